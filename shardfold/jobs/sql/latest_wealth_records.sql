-- Each server's gold record with the numerically greatest id.
SELECT * FROM wealth
QUALIFY row_number() OVER (PARTITION BY shard ORDER BY regexp_extract('0' || id, '^[0-9]+')::BIGNUM DESC, id DESC) = 1
