-- Order lines as a labelled regression table.
SELECT l_orderkey, l_linenumber, [l_extendedprice, l_discount, l_tax, l_quantity] AS features,
       l_extendedprice * (1 - l_discount) * (1 + l_tax) / 1000 AS label
FROM lineitem
WHERE l_extendedprice IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL AND l_quantity IS NOT NULL
