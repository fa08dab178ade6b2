SELECT c.constructor_ref, k.nationality
FROM c_constructors c LEFT JOIN c_country_dim k ON k.code = c.country_code
WHERE c.name = 'Scuderia Valcor'
