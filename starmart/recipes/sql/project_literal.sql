SELECT *, 'each' AS unit, NULL::INT AS counted FROM stocks
