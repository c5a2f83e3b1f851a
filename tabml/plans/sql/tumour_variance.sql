-- Population variance of each clean tumour score and whether it is above 0.
WITH c AS (
  SELECT * FROM tumour_samples
  WHERE sample_code IS NOT NULL AND clump_thickness IS NOT NULL AND cell_size_uniformity IS NOT NULL
    AND cell_shape_uniformity IS NOT NULL AND marginal_adhesion IS NOT NULL AND epithelial_cell_size IS NOT NULL
    AND regexp_full_match(trim(bare_nuclei), '[+-]?[0-9]+') AND bland_chromatin IS NOT NULL
    AND normal_nucleoli IS NOT NULL AND mitoses IS NOT NULL AND tumour_class IS NOT NULL
), l AS (
  SELECT 'clump_thickness' AS feature, CAST(clump_thickness AS DOUBLE) AS v FROM c
  UNION ALL SELECT 'cell_size_uniformity', cell_size_uniformity FROM c
  UNION ALL SELECT 'cell_shape_uniformity', cell_shape_uniformity FROM c
  UNION ALL SELECT 'marginal_adhesion', marginal_adhesion FROM c
  UNION ALL SELECT 'epithelial_cell_size', epithelial_cell_size FROM c
  UNION ALL SELECT 'bare_nuclei', CAST(trim(bare_nuclei) AS INTEGER) FROM c
  UNION ALL SELECT 'bland_chromatin', bland_chromatin FROM c
  UNION ALL SELECT 'normal_nucleoli', normal_nucleoli FROM c
  UNION ALL SELECT 'mitoses', mitoses FROM c
)
SELECT feature, CASE WHEN min(v) = max(v) THEN 0.0 ELSE var_pop(v) END AS variance,
       min(v) <> max(v) AND var_pop(v) > 0 AS kept
FROM l GROUP BY feature
