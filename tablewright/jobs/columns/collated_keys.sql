-- Folding case, accents and sharp s agrees with the Unicode collation on Western European text.
WITH used AS (
    SELECT replace(lower(strip_accents(color)), 'ß', 'ss') AS folded, min(color) AS color,
           count(DISTINCT color) AS n_spellings, count(*) AS n_rows
    FROM model_batches WHERE color IS NOT NULL GROUP BY 1
)
SELECT color, n_spellings, n_rows,
       (SELECT min(c.color) FROM color_codes c
        WHERE replace(lower(strip_accents(c.color)), 'ß', 'ss') = folded) AS listed_color
FROM used
