SELECT origin,
       CASE WHEN failed THEN 'call failed'
            WHEN json_type(answer) IS DISTINCT FROM 'OBJECT'
              OR json_type(answer, '$.ok') NOT IN ('BOOLEAN', 'NULL') THEN 'unreadable reply'
            ELSE coalesce(answer ->> '$.error', 'no reason given') END AS reason,
       count(*) AS n_replies, count(DISTINCT username) AS n_accounts,
       min(replied_at) AS first_at, max(replied_at) AS last_at
FROM answers WHERE NOT ok GROUP BY origin, reason
