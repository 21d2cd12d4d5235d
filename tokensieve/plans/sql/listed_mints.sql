-- The gravest valid status of each blacklisted mint.
SELECT token_address, if(bool_or(status = 'confirmed'), 'confirmed', 'pending') AS status
FROM blacklist
WHERE status IN ('pending', 'confirmed')
GROUP BY token_address
