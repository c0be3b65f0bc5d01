-- gold_dim_suppliers
SELECT supplier_id, supplier_name, ingredient, continent, city, district,
       supplier_size, is_approved, latitude, longitude
FROM s_suppliers
