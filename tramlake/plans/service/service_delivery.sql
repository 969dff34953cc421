WITH days AS (
    SELECT service_id, day::DATE AS service_date
    FROM calendar, generate_series(start_date, end_date, INTERVAL 1 DAY) AS series(day)
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)] = 1
    UNION SELECT service_id, date FROM calendar_dates WHERE exception_type = 1
    EXCEPT SELECT service_id, date FROM calendar_dates WHERE exception_type = 2
),
times AS (
    SELECT trip_id,
           CASE WHEN regexp_full_match(clock, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN
               split_part(clock, ':', 1)::INT * 3600
               + split_part(clock, ':', 2)::INT * 60
               + split_part(clock, ':', 3)::INT
           END AS seconds
    FROM (SELECT trip_id, unnest([arrival_time, departure_time]) AS clock FROM stop_times)
),
dated AS (
    SELECT DISTINCT route_id, service_date, trip_id, ends - starts AS duration,
           service_date + to_seconds(starts) AS starts_at,
           service_date + to_seconds(ends) AS ends_at
    FROM trips
    JOIN days USING (service_id)
    JOIN (SELECT trip_id, min(seconds) AS starts, max(seconds) AS ends FROM times GROUP BY trip_id)
        USING (trip_id)
    WHERE starts_with(trip_id, 'SF:') AND starts IS NOT NULL
),
reports AS (
    SELECT trip_id, timestamp FROM vehicles UNION SELECT trip_id, timestamp FROM vehicle_archive
),
judged AS (
    SELECT d.*,
           CASE WHEN EXISTS (
                    FROM reports r
                    WHERE 'SF:' || r.trip_id = d.trip_id
                      AND (r.timestamp - INTERVAL 4 HOUR)::DATE = d.service_date
                ) THEN 'operated'
                WHEN heard.timestamp <= ends_at THEN 'missed'
                ELSE 'unknown' END AS outcome
    FROM dated d
    ASOF LEFT JOIN reports heard ON starts_at <= heard.timestamp
)
SELECT route_id, service_date, count(*) AS scheduled_trips,
       count(*) FILTER (outcome = 'operated') AS operated_trips,
       count(*) FILTER (outcome = 'missed') AS missed_trips,
       count(*) FILTER (outcome = 'unknown') AS unknown_trips,
       sum(duration)::BIGINT AS scheduled_seconds,
       sum(if(outcome = 'missed', duration, 0))::BIGINT AS missed_seconds
FROM judged
GROUP BY route_id, service_date
