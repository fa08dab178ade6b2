SELECT constructor_ref, status, count(*) AS entries FROM c_results GROUP BY 1, 2
