-- silver_suppliers
SELECT * FROM s_suppliers
