-- Hierarchy ids decoded by consuming one token at a time from the left of the bit string.
WITH RECURSIVE e AS (
  SELECT business_entity_id, org,
         CASE WHEN org IS NULL THEN ''
              ELSE rtrim(array_to_string(list_transform(string_split(org, ''),
                     lambda c: lpad(bin(('0x' || c)::INTEGER), 4, '0')), ''), '0') END AS bits
  FROM employee),
step(id, org, rest, path, done) AS (
  SELECT business_entity_id, org, bits, '/', FALSE FROM e
  UNION ALL
  SELECT id, org,
         substr(rest, len + 1),
         path || CAST((('0b' || vbits)::INTEGER + addv) AS VARCHAR)
              || CASE WHEN length(rest) < len THEN '/' WHEN substr(rest, len, 1) = '0' THEN '.' ELSE '/' END,
         FALSE
  FROM (
    SELECT *, CASE cls WHEN 1 THEN substr(p, 3, 2)
                       WHEN 2 THEN substr(p, 4, 2)
                       WHEN 3 THEN substr(p, 4, 3)
                       WHEN 4 THEN substr(p, 4, 2) || substr(p, 7, 1) || substr(p, 9, 3)
                       WHEN 5 THEN substr(p, 5, 3) || substr(p, 9, 3) || substr(p, 13, 1) || substr(p, 15, 3) END AS vbits
    FROM (
      SELECT *, rpad(rest, len, '0') AS p FROM (
        SELECT *, CASE cls WHEN 1 THEN 5 WHEN 2 THEN 6 WHEN 3 THEN 7 WHEN 4 THEN 12 WHEN 5 THEN 18 END AS len,
                  CASE cls WHEN 1 THEN 0 WHEN 2 THEN 4 WHEN 3 THEN 8 WHEN 4 THEN 16 WHEN 5 THEN 80 END AS addv
        FROM (
          SELECT *, CASE WHEN rest LIKE '01%' THEN 1 WHEN rest LIKE '100%' THEN 2 WHEN rest LIKE '101%' THEN 3
                         WHEN rest LIKE '110%' THEN 4 WHEN rest LIKE '1110%' THEN 5 END AS cls
          FROM step WHERE rest <> '') WHERE cls IS NOT NULL))))
SELECT id AS business_entity_id, org, arg_max(path, length(path)) AS organizationnode
FROM step GROUP BY id, org
