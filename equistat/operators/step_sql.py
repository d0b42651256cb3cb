"""Spark SQL text for one update of the centers, from per-cluster statistics.

The statistics have a small row for each problem, cluster and group.  Writing the
update as one statement keeps the driver's work to one call.
"""

from __future__ import annotations

from collections.abc import Sequence

BISECTION_STEPS = 10
BALANCE_TOL = "1e-8"


def q(name: str) -> str:
    """Quote an identifier."""
    return "`" + name.replace("`", "``") + "`"


def sq_dist_sql(a: str, b: str) -> str:
    """Squared distance of two equally long arrays (higher-order form)."""
    return f"aggregate(zip_with({a}, {b}, (x1, y1) -> (x1 - y1) * (x1 - y1)), 0D, (s1, v1) -> s1 + v1)"


def wide_sql(stats: str, centers: str, key: Sequence[str], scope: str) -> str:
    """One row per center with its A and B statistics, the group means and
    squared errors (``sse = sum_sq - n |mean - center|^2``, at least 0) and
    the problem's group totals ``NA``, ``NB``."""
    keys = ", ".join(q(k) for k in key)
    ckeys = ", ".join(f"c.{q(k)}" for k in key)
    on = " AND ".join([f"c.{q(k)} = p.{q(k)}" for k in key] + ["c.cluster_id = p.cluster_id"])

    def pick(col, grp):
        return f"first(CASE WHEN grp = '{grp}' THEN {col} END, true)"

    return f"""
SELECT *,
       greatest(ss_a - n_a * {sq_dist_sql('mean_a', 'center')}, 0D) AS sse_a,
       greatest(ss_b - n_b * {sq_dist_sql('mean_b', 'center')}, 0D) AS sse_b
FROM (
  SELECT {ckeys}, c.{q(scope)}, c.cluster_id, c.center,
         p.n_a, p.ss_a, p.sums_a, p.n_b, p.ss_b, p.sums_b,
         sum(coalesce(p.n_a, 0)) OVER (PARTITION BY {ckeys}) AS NA,
         sum(coalesce(p.n_b, 0)) OVER (PARTITION BY {ckeys}) AS NB,
         sum(coalesce(p.ss_a, 0D)) OVER (PARTITION BY {ckeys}) AS SSA,
         sum(coalesce(p.ss_b, 0D)) OVER (PARTITION BY {ckeys}) AS SSB,
         CASE WHEN p.n_a > 0 THEN slice(transform(p.sums_a, s2 -> s2 / p.n_a), 1, size(c.center)) END AS mean_a,
         CASE WHEN p.n_b > 0 THEN slice(transform(p.sums_b, s2 -> s2 / p.n_b), 1, size(c.center)) END AS mean_b
  FROM {centers} c LEFT JOIN (
    SELECT {keys}, cluster_id,
           {pick('n', 'A')} AS n_a, {pick('sum_sq', 'A')} AS ss_a, {pick('sums', 'A')} AS sums_a,
           {pick('n', 'B')} AS n_b, {pick('sum_sq', 'B')} AS ss_b, {pick('sums', 'B')} AS sums_b
    FROM ({stats}) GROUP BY {keys}, cluster_id
  ) p ON {on}
)"""


def bisection_sql(fa: str, fb: str, terms: str) -> str:
    """Offsets ``x_i`` balancing the two groups' costs with one shared weight.

    ``terms`` is an array of ``struct(a, b, l)``; ``fa``/``fb`` are the fixed
    costs.  From ``g = 1/2``, each step t = 1..10 computes every
    ``x = (1-g) b l / (g a + (1-g) b)`` (0 for a zero denominator),
    ``fA = fa + sum a x^2`` and ``fB = fb + sum b (l-x)^2``, stops when
    ``|fA - fB| < 1e-8`` and otherwise moves g by ``2^-(t+1)`` (up when
    ``fA > fB``).  The offsets of the last step computed are returned.
    """
    xs = (
        f"transform({terms}, c3 -> CASE WHEN acc.g * c3.a + (1D - acc.g) * c3.b = 0D THEN 0D "
        f"ELSE (1D - acc.g) * c3.b * c3.l / (acc.g * c3.a + (1D - acc.g) * c3.b) END)"
    )
    f_a = f"({fa} + aggregate(zip_with({terms}, {xs}, (c4, x4) -> c4.a * x4 * x4), 0D, (s4, v4) -> s4 + v4))"
    f_b = (
        f"({fb} + aggregate(zip_with({terms}, {xs}, (c5, x5) -> c5.b * (c5.l - x5) * (c5.l - x5)), 0D, "
        f"(s5, v5) -> s5 + v5))"
    )
    balanced = f"abs({f_a} - {f_b}) < {BALANCE_TOL}"
    return f"""aggregate(sequence(1, {BISECTION_STEPS}),
  named_struct('g', 0.5D, 'xs', CAST(array() AS array<double>), 'done', false),
  (acc, t) -> CASE WHEN acc.done THEN acc ELSE named_struct(
    'g', CASE WHEN {balanced} THEN acc.g
              WHEN {f_a} > {f_b} THEN acc.g + pow(2D, -(t + 1))
              ELSE acc.g - pow(2D, -(t + 1)) END,
    'xs', {xs},
    'done', {balanced}) END).xs"""


def fair_step_sql(wide: str, key: Sequence[str], coupling: str = "cluster") -> str:
    """The fair update of every center: adds ``new_center``, ``moved`` and
    ``mixed`` to the rows of ``wide``."""
    keys = ", ".join(q(k) for k in key)
    base = f"""
SELECT *, coalesce(coalesce(n_a, 0) > 0 AND coalesce(n_b, 0) > 0 AND l > 0, false) AS mixed
FROM (
  SELECT *,
         CASE WHEN coalesce(n_a, 0) > 0 AND coalesce(n_b, 0) > 0 THEN sqrt({sq_dist_sql('mean_a', 'mean_b')}) END AS l,
         try_divide(CAST(n_a AS DOUBLE), NA) AS a, try_divide(CAST(n_b AS DOUBLE), NB) AS b,
         try_divide(sse_a, NA) AS fa, try_divide(sse_b, NB) AS fb
  FROM ({wide})
)"""
    if coupling == "cluster":
        with_x = f"""
SELECT *, CASE WHEN mixed THEN
  {bisection_sql('fa', 'fb', "array(named_struct('a', a, 'b', b, 'l', l))")}[0] END AS x
FROM ({base})"""
    elif coupling == "global":
        on = " AND ".join([f"m.{q(k)} = s.{q(k)}" for k in key] + ["m.cluster_id = s.cluster_id"])
        with_x = f"""
SELECT m.*, s.x FROM (
  SELECT *, sum(coalesce(fa, 0D)) OVER (PARTITION BY {keys}) AS fa_all,
            sum(coalesce(fb, 0D)) OVER (PARTITION BY {keys}) AS fb_all
  FROM ({base})
) m LEFT JOIN (
  SELECT {keys}, inline(transform(terms, (c6, i6) -> named_struct('cluster_id', c6.cluster_id, 'x', xs[i6])))
  FROM (
    SELECT {keys}, terms, {bisection_sql('fa_all', 'fb_all', 'terms')} AS xs
    FROM (
      SELECT {keys}, array_sort(collect_list(named_struct('cluster_id', cluster_id, 'a', a, 'b', b, 'l', l))) AS terms,
             first(fa_all) AS fa_all, first(fb_all) AS fb_all
      FROM (
        SELECT *, sum(coalesce(fa, 0D)) OVER (PARTITION BY {keys}) AS fa_all,
                  sum(coalesce(fb, 0D)) OVER (PARTITION BY {keys}) AS fb_all
        FROM ({base})
      ) WHERE mixed GROUP BY {keys}
    )
  )
) s ON {on}"""
    else:
        raise ValueError("coupling must be 'cluster' or 'global'")
    return f"""
SELECT *, sqrt({sq_dist_sql('new_center', 'center')}) AS moved
FROM (
  SELECT *, CASE WHEN mixed THEN zip_with(mean_a, mean_b, (p7, q7) -> p7 + (x / l) * (q7 - p7))
                 WHEN mean_a IS NOT NULL THEN mean_a
                 WHEN mean_b IS NOT NULL THEN mean_b
                 ELSE center END AS new_center
  FROM ({with_x})
)"""


def standard_step_sql(wide: str) -> str:
    """The Lloyd update: each center becomes the mean of its points; a
    center without points stays.  Adds ``new_center``, ``moved``, ``mixed``."""
    return f"""
SELECT *, sqrt({sq_dist_sql('new_center', 'center')}) AS moved
FROM (
  SELECT *, false AS mixed,
         CASE WHEN coalesce(n_a, 0) + coalesce(n_b, 0) > 0 THEN
           slice(transform(CASE WHEN sums_a IS NULL THEN sums_b WHEN sums_b IS NULL THEN sums_a
                                ELSE zip_with(sums_a, sums_b, (p8, q8) -> p8 + q8) END,
                           s8 -> s8 / (coalesce(n_a, 0) + coalesce(n_b, 0))), 1, size(center))
         ELSE center END AS new_center
  FROM ({wide})
)"""
