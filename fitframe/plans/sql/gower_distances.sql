-- The Gower distance of every ordered pair of different rows of the table "compared", by brute force.
WITH points AS (
    SELECT id, [home, intent, grade, prior_default] AS categories,
           list_transform([age, income, years_employed, amount, interest_rate, income_share, history_years],
                          lambda x: CASE WHEN isfinite(x) THEN x END) AS numbers
    FROM compared
),
spans AS (
    SELECT list(span ORDER BY place) AS spans
    FROM (SELECT place, max(numbers[place]) - min(numbers[place]) AS span
          FROM points, range(1, 8) AS r(place) GROUP BY place)
)
SELECT a.id AS id_a, b.id AS id_b,
       list_avg(list_concat(
           list_transform(range(1, 8), lambda i: abs(a.numbers[i] - b.numbers[i]) / if(spans[i] = 0, 1, spans[i])),
           list_transform(range(1, 5), lambda i: (a.categories[i] <> b.categories[i])::DOUBLE))) AS distance
FROM points AS a, points AS b, spans WHERE a.id <> b.id
