WITH kept AS (SELECT * FROM passengers WHERE NOT (coalesce(survived IN (0, 1), false) AND embarked IS NULL)),
labelled AS (
    SELECT passenger_id, survived,
           row_number() OVER (PARTITION BY survived ORDER BY md5('42:' || passenger_id)) AS place
    FROM kept WHERE survived IN (0, 1)
),
sizes AS (
    SELECT survived, count(*) AS n, sum(count(*)) OVER () AS everyone, (everyone + 3) // 4 AS seats
    FROM labelled GROUP BY survived
),
tests AS (
    SELECT *, seats * n // everyone + (row_number() OVER (ORDER BY seats * n % everyone DESC, survived)
                                       <= seats - sum(seats * n // everyone) OVER ())::INT AS n_test
    FROM sizes
),
rests AS (SELECT survived, n_test, n - n_test AS m, everyone - seats AS rest, (rest + 3) // 4 AS places FROM tests),
quotas AS (
    SELECT survived, n_test, places * m // rest + (row_number() OVER (ORDER BY places * m % rest DESC, survived)
                                                   <= places - sum(places * m // rest) OVER ())::INT AS n_val
    FROM rests
),
assigned AS (
    SELECT kept.*, CASE WHEN place IS NULL THEN 'submit' WHEN place <= n_test THEN 'test'
                        WHEN place <= n_test + n_val THEN 'val' ELSE 'train' END AS split
    FROM kept LEFT JOIN (SELECT * FROM labelled JOIN quotas USING (survived)) USING (passenger_id)
),
ports AS (SELECT list_sort(list(DISTINCT embarked))[2:] AS ports FROM assigned WHERE split = 'train'),
points AS (
    SELECT passenger_id, split, sibsp, parch,
           list_concat(
               list_transform([pclass, (sex = 'male')::INT, age, sibsp, parch, fare],
                          lambda x: if(isfinite(x), x, NULL)),
               list_transform(ports, lambda port: (embarked IS NOT DISTINCT FROM port)::DOUBLE)) AS point
    FROM assigned, ports
),
donors AS (
    SELECT q.passenger_id, target, d.point[target] AS x,
           round(sqrt(len(q.point) * list_avg(list_transform(list_zip(q.point, d.point),
                      lambda p: (p[1] - p[2]) ** 2))), 9)
               AS distance
    FROM (VALUES (3), (6)) AS targets(target), points AS q, points AS d
    WHERE q.point[target] IS NULL AND d.point[target] IS NOT NULL AND d.split = 'train'
    QUALIFY row_number() OVER (PARTITION BY q.passenger_id, target ORDER BY distance, d.passenger_id) <= 5
),
estimates AS (
    SELECT passenger_id, target, coalesce(avg(x) FILTER (distance = 0), sum(x / distance) / sum(1 / distance)) AS x
    FROM donors GROUP BY ALL
),
filled AS (
    SELECT p.*, coalesce(point[3], a.x) AS age, coalesce(point[6], f.x) AS fare
    FROM points AS p
    LEFT JOIN estimates AS a ON a.passenger_id = p.passenger_id AND a.target = 3
    LEFT JOIN estimates AS f ON f.passenger_id = p.passenger_id AND f.target = 6
),
fitted AS (
    SELECT avg(age) AS age_mean, if(min(age) < max(age), stddev_pop(age), 1) AS age_deviation,
           avg(fare) AS fare_mean, if(min(fare) < max(fare), stddev_pop(fare), 1) AS fare_deviation
    FROM filled WHERE split = 'train'
)
SELECT passenger_id, split, age, fare, (age - age_mean) / age_deviation AS age_z,
       (fare - fare_mean) / fare_deviation AS fare_z, (age_z <= -1)::INT AS young, (sibsp <= 2)::INT AS few_sibsp,
       (parch <= 3)::INT AS few_parch
FROM filled, fitted
