"""DuckDB SQL for the only resampling query with no random sampling. It compares all pairs, so use small tables."""

from driftwell.queries.inputs_sql import FEATURES, ELIGIBLE_IMAGES

CLASS_KNN = f"""
WITH kept AS {ELIGIBLE_IMAGES},
pairs AS (
    SELECT a.image_id, a.label, b.image_id AS neighbour_id,
           {" + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in FEATURES)} AS squared
    FROM kept a JOIN kept b ON a.label = b.label AND a.image_id <> b.image_id
)
SELECT image_id, (row_number() OVER (PARTITION BY image_id ORDER BY squared, neighbour_id))::INT AS neighbour_rank,
       label, neighbour_id, sqrt(squared) AS distance
FROM pairs
QUALIFY neighbour_rank <= (SELECT least(3, min(n) - 1) FROM (SELECT count(*) AS n FROM kept GROUP BY label))
"""
