-- Closed-form single-input linear fits over id-based folds.
WITH {typed_flights},
{prepared_flights},

pts AS (
  SELECT CAST(p.flight_id % 5 AS INTEGER) AS fold, CAST(p.DepDelay AS DOUBLE) AS x, CAST(p.ArrDelay AS DOUBLE) AS y
  FROM prepared p WHERE p.DepDelay IS NOT NULL),

grid AS (SELECT grid_index, reg_param AS lam, elastic_net_param AS alpha FROM model_grid WHERE family = 'linear'),

stats AS (
  SELECT g.grid_index, f.fold, g.lam, g.alpha,
         covar_pop(x, y) AS c, stddev_pop(x) AS sx, stddev_pop(y) AS sy, avg(x) AS mx, avg(y) AS my
  FROM grid g CROSS JOIN (SELECT DISTINCT fold FROM pts) f JOIN pts p ON p.fold <> f.fold
  GROUP BY g.grid_index, f.fold, g.lam, g.alpha),

lines AS (
  SELECT grid_index, fold,
         sign(c) * greatest(abs(c) / sx - lam * alpha, 0) / (sx * (1 + lam * (1 - alpha) / sy)) AS slope, mx, my
  FROM stats)
SELECT l.grid_index, l.fold, l.slope, l.my - l.slope * l.mx AS intercept,
       CASE WHEN var_pop(p.y) > 0
            THEN 1 - sum((p.y - (l.my - l.slope * l.mx) - l.slope * p.x) ** 2) / (var_pop(p.y) * count(*)) END AS r2
FROM lines l JOIN pts p ON p.fold = l.fold
GROUP BY l.grid_index, l.fold, l.slope, l.mx, l.my
