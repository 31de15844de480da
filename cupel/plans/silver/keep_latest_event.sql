SELECT user_id, event_type, event_id, ts, value, props
FROM events
WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_type
    ORDER BY ts DESC, event_id DESC, value NULLS LAST, props NULLS LAST
) = 1
