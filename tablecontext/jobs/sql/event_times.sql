WITH matched AS (
    SELECT id, regexp_extract(
        {{normalised_text}},
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?'
        || '(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS p
    FROM (SELECT id, promised_for AS raw FROM shop_orders)
), counted AS (
    SELECT id, try_cast(p.day AS DATE) AS on_day, if(p.sign = '-', -1, 1) AS east,
           [('0' || digits)::BIGINT
            FOR digits IN [p.h, p.m, p.s, rpad(p.fraction, 3, '0'), p.zone_h, p.zone_m]] AS n
    FROM matched
), instants AS (
    SELECT id, CASE WHEN n[1] < 24 AND n[2] < 60 AND n[3] < 60 AND n[6] < 60
                         AND n[5] * 60 + n[6] <= 18 * 60
        THEN on_day + to_minutes(n[1] * 60 + n[2] - east * (n[5] * 60 + n[6]))
             + to_milliseconds(n[3] * 1000 + n[4]) END AS t
    FROM counted)
SELECT id, {{time_text}} AS iso_time, strftime(t, '%Y-%m-%d %H:%M:%SZ') AS readable_time
FROM instants
