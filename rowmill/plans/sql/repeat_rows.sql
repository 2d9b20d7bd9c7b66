SELECT p_partkey, unnest(generate_series(1, p_size)) AS copy_no, p_name, p_brand, p_retailprice
FROM part
