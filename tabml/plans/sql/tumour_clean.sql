-- Complete tumour samples with every score an integer; '?' and nulls drop the row.
SELECT sample_code, clump_thickness, cell_size_uniformity, cell_shape_uniformity, marginal_adhesion,
       epithelial_cell_size, CAST(trim(bare_nuclei) AS INTEGER) AS bare_nuclei, bland_chromatin,
       normal_nucleoli, mitoses, tumour_class
FROM tumour_samples
WHERE sample_code IS NOT NULL AND clump_thickness IS NOT NULL AND cell_size_uniformity IS NOT NULL
  AND cell_shape_uniformity IS NOT NULL AND marginal_adhesion IS NOT NULL AND epithelial_cell_size IS NOT NULL
  AND regexp_full_match(trim(bare_nuclei), '[+-]?[0-9]+') AND bland_chromatin IS NOT NULL
  AND normal_nucleoli IS NOT NULL AND mitoses IS NOT NULL AND tumour_class IS NOT NULL
