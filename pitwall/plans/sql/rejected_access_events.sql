accounts AS (
  SELECT 'admin' AS login
  UNION SELECT constructor_ref || '_c' FROM c_constructors
  UNION SELECT driver_ref || '_d' FROM c_drivers
),
events AS (
  SELECT DISTINCT ON (event_id) event_id, lower(trim(login)) AS login, coalesce(upper(trim(action)), '') AS action, occurred_at
  FROM access_events
)
SELECT event_id, login, action, occurred_at,
       CASE WHEN action NOT IN ('LOGIN', 'LOGOUT') THEN 'action' ELSE 'login' END AS reason
FROM events
WHERE action NOT IN ('LOGIN', 'LOGOUT') OR login IS NULL OR login NOT IN (SELECT login FROM accounts)
