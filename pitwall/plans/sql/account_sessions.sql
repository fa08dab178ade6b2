accounts AS (
  SELECT 'admin' AS login, 'Admin' AS account_type
  UNION SELECT constructor_ref || '_c', 'Escuderia' FROM c_constructors
  UNION SELECT driver_ref || '_d', 'Piloto' FROM c_drivers
),
events AS (
  SELECT DISTINCT ON (event_id) event_id, lower(trim(login)) AS login, upper(trim(action)) AS action, occurred_at
  FROM access_events
),
followed AS (
  SELECT *, lead(action) OVER w AS next_action, lead(occurred_at) OVER w AS next_at
  FROM events JOIN accounts USING (login) WHERE action IN ('LOGIN', 'LOGOUT')
  WINDOW w AS (PARTITION BY login ORDER BY occurred_at, event_id)
)
SELECT event_id, login, account_type, occurred_at AS started_at,
       CASE WHEN next_action = 'LOGOUT' THEN next_at END AS ended_at,
       CASE WHEN next_action = 'LOGOUT' THEN floor(epoch(next_at - occurred_at))::bigint END AS seconds
FROM followed WHERE action = 'LOGIN'
