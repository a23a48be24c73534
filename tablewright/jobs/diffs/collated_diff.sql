-- Folding case, accents and sharp s agrees with the Unicode collation on Western European text.
SELECT id, ref_code, color,
       EXISTS (SELECT 1 FROM model_replica r
               WHERE r.id = t.id
                 AND replace(lower(strip_accents(r.ref_code)), 'ß', 'ss')
                     = replace(lower(strip_accents(t.ref_code)), 'ß', 'ss')
                 AND replace(lower(strip_accents(r.color)), 'ß', 'ss')
                     = replace(lower(strip_accents(t.color)), 'ß', 'ss')) AS spelling_only
FROM model_target t ANTI JOIN model_replica USING (id, ref_code, color)
