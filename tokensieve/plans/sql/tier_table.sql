-- The points and tier of every combination of classes, with the range of values that each class covers.
SELECT *, (3 * score_class + 0.5 * growth_class + 2 * cap_class)::DOUBLE AS points,
    CASE WHEN points IN (8.5, 11.5) OR points < 6 THEN 4 WHEN points < 9 THEN 3 WHEN points < 12 THEN 2 ELSE 1
    END AS tier
FROM (VALUES (1, '-inf'::DOUBLE, 0.5), (2, 0.5, 0.7), (3, 0.7, 'inf'::DOUBLE)) s(score_class, score_from, score_to),
    (VALUES (0, '-inf'::DOUBLE, 100), (1, 100, 'inf'::DOUBLE)) g(growth_class, growth_from, growth_to),
    (VALUES (1, '-inf'::DOUBLE, 1e4), (2, 1e4, 2e4), (3, 2e4, 'inf'::DOUBLE)) c(cap_class, cap_from, cap_to)
