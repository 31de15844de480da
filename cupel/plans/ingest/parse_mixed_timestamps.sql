WITH texts AS (
    SELECT stage_id, nullif(trim(created_at, ' '), '') AS t FROM staged_customer
),
parsed AS (
    SELECT stage_id, t,
           CASE WHEN t >= '0001' AND regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])'
                    || ':[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
                    THEN 'iso'
                WHEN regexp_full_match(t, '\d\d\.\d\d\.\d{4}( ([01]\d|2[0-3]):[0-5]\d)?')
                    THEN 'dotted'
                WHEN regexp_full_match(t, '\d{9,10}') THEN 'epoch_s'
                WHEN regexp_full_match(t, '\d{12,13}') THEN 'epoch_ms' END AS written,
           regexp_extract(t, '[+-]\d\d:\d\d$') AS shift,
           CASE written
               WHEN 'iso' THEN
                   TRY_CAST(regexp_replace(t, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                   - to_minutes(coalesce(TRY_CAST(shift[1:3] AS INTEGER) * 60
                                         + TRY_CAST(shift[1] || shift[5:6] AS INTEGER), 0))
               WHEN 'dotted' THEN try_strptime(t, ['%d.%m.%Y %H:%M', '%d.%m.%Y'])
               WHEN 'epoch_s' THEN make_timestamp(CAST(t AS BIGINT) * 1000000)
               WHEN 'epoch_ms' THEN make_timestamp(CAST(t AS BIGINT) * 1000) END AS instant
    FROM texts
)
SELECT stage_id,
       CASE WHEN t IS NULL THEN 'missing' WHEN year(instant) BETWEEN 1 AND 9999 THEN written
            ELSE 'bad' END AS form,
       CASE WHEN year(instant) BETWEEN 1 AND 9999 THEN instant END AS created_at
FROM parsed
