-- Distinct normalized names per county and the most frequent one.
WITH m AS (SELECT county, lower(regexp_replace(county_name, '^\s+|\s+$', '', 'g')) AS name
           FROM station_county_map WHERE county IS NOT NULL),
n AS (SELECT county, name, count(*) AS k FROM m GROUP BY ALL),
best AS (SELECT county, name FROM (SELECT *, row_number() OVER (PARTITION BY county ORDER BY k DESC, name) AS rn
                                   FROM n WHERE name IS NOT NULL) WHERE rn = 1)
SELECT n.county, sum(k) AS cells, count(n.name) AS names, any_value(best.name) AS name, count(n.name) <= 1 AS consistent
FROM n LEFT JOIN best USING (county) GROUP BY n.county
