WITH mentions AS (
    SELECT symbol AS stream, subscribed_at, NULL AS received_at FROM feed_subscriptions
    UNION ALL
    SELECT lower(event ->> '$.s'), NULL, received_at
    FROM {{frames}}
    WHERE reason IS NULL AND (event ->> '$.e') = 'trade' AND json_type(event, '$.s') = 'VARCHAR'
)
SELECT stream,
       count(subscribed_at) AS n_subscriptions,
       min(subscribed_at) AS first_subscribed_at,
       count(received_at) AS n_trades,
       max(received_at) AS last_received_at,
       CASE WHEN n_subscriptions = 0 THEN 'unsubscribed'
            WHEN n_trades > 0 THEN 'ok'
            WHEN stream <> lower(stream) THEN 'wrong_case'
            ELSE 'silent' END AS verdict
FROM mentions
GROUP BY stream
