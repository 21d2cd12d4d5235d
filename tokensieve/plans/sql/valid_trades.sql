SELECT DISTINCT * FROM trades
WHERE address IS NOT NULL AND wallet IS NOT NULL AND side IN ('buy', 'sell') AND token_amount > 0
