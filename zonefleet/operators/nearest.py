"""Nearest zone of points, by looking up the few edges that can be nearest anywhere in a cell.

Space is cut into square cells, and each level merges 4 x 4 cells of the one below.  Near a
zone edge the cells are small, elsewhere they grow with the distance: a cell is cut further
as long as the 3 x 3 cells of its size around it hold an edge.  So the zones alone set how
many cells there are, however many points there are.

The nearest edge of a point is less than three cells of the next level away, so it lies in
the 7 x 7 of them around.  Of the edges found there, a cell keeps those that are nearest
for some point in it, and only these are compared with its points.  An edge is out if some
point of another edge is nearer to all four corners: the difference of squared distances to two
fixed places is linear, so what holds at the corners holds in the whole cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonefleet.config import written_once
from zonefleet.functions.geometry import nearest_on_segment, point_segment_distance, segment_touches_box
from zonefleet.operators.spatial import ZoneIndex

FARTHEST = 1 << 40  # cells beyond count as this far: there every edge is compared
TOP = 20  # 4 ** 20 cells of the lowest level span FARTHEST
ENDS = ("x1", "y1", "x2", "y2")


def _cell(level: Column, row: Column, col: Column) -> Column:
    return F.struct(level.cast("int").alias("level"), row.cast("long").alias("row"), col.cast("long").alias("col"))


def _up(c: Column, levels: Column | int) -> Column:
    return F.call_function("shiftright", c, (F.lit(2) * levels).cast("int") if isinstance(levels, Column) else F.lit(2 * levels))


def _block(cell: Column, low: int, high: int) -> Column:
    """The cells of one level whose row and column differ from ``cell``'s by ``low`` to ``high``."""
    return F.array(*[_cell(cell["level"], cell["row"] + i, cell["col"] + j) for i in range(low, high + 1) for j in range(low, high + 1)])


def _edge_cells(index: ZoneIndex) -> DataFrame:
    """Every zone edge with the cells of all levels that it passes through."""
    size = index.cell_size

    def span(a: str, b: str, origin: float) -> Column:
        low, high = F.least(f"e.{a}", f"e.{b}"), F.greatest(f"e.{a}", f"e.{b}")
        return F.sequence(F.floor((low - F.lit(origin)) / F.lit(size)), F.floor((high - F.lit(origin)) / F.lit(size)))

    # Edges that two zones share run the same way, so that they are equal and only the first zone's counts.
    e = F.col("e")
    turned = (e["x1"] > e["x2"]) | ((e["x1"] == e["x2"]) & (e["y1"] > e["y2"]))
    same_way = F.struct(*[F.when(turned, e[other]).otherwise(e[c]).alias(c) for c, other in zip(ENDS, ("x2", "y2", "x1", "y1"))])
    edges = (index.zones.select("zone_pos", "id_zone", F.explode("edges").alias("e")).select("zone_pos", "id_zone", same_way.alias("e"))
             .groupBy("e").agg(F.min(F.struct("zone_pos", "id_zone")).alias("zone"))
             .select("e", "zone", F.explode(span("y1", "y2", index.min_lat)).alias("r"), span("x1", "x2", index.min_lng).alias("cs"))
             .select("e", "zone", "r", F.explode("cs").alias("c")))
    south, west = F.lit(index.min_lat) + F.col("r") * F.lit(size), F.lit(index.min_lng) + F.col("c") * F.lit(size)
    pad = F.lit(size * 1e-6)
    edges = edges.where(segment_touches_box(e, west - pad, south - pad, west + F.lit(size) + pad, south + F.lit(size) + pad))
    levels = F.explode(F.array(*[_cell(F.lit(n), _up(F.col("r"), n), _up(F.col("c"), n)) for n in range(TOP + 1)]))
    return edges.select(levels.alias("cell"), "e", "zone").distinct()


def _search_cells(held: DataFrame) -> DataFrame:
    """The cells that cover space once, each with the cell of the level where its edges are sought."""
    near = written_once(held.select("cell").distinct().select(F.explode(_block(F.col("cell"), -1, 1)).alias("cell")).distinct(), "near-cells")
    cell = F.col("cell")
    corner = _cell(cell["level"] - 1, cell["row"] * 4, cell["col"] * 4)
    parts = near.where(cell["level"] > 0).select(cell.alias("around"), F.explode(_block(corner, 0, 3)).alias("cell"))
    return near.where(cell["level"] == 0).select(cell.alias("around"), "cell").unionByName(parts.join(near, "cell", "left_anti"))


def _nearest_edges(cells: DataFrame, held: DataFrame, index: ZoneIndex) -> DataFrame:
    """Per search cell the edges that can be nearest to a point in it."""
    found = (cells.select(F.col("cell").alias("_cell"), F.explode(_block(F.col("around"), -3, 3)).alias("cell"))
             .join(held, "cell").select("_cell", "e", "zone").distinct())
    width = F.lit(index.cell_size) * F.pow(F.lit(4.0), F.col("_cell.level"))
    places = [(F.lit(index.min_lng) + (F.col("_cell.col") + j) * width, F.lit(index.min_lat) + (F.col("_cell.row") + i) * width)
              for i, j in ((0, 0), (0, 1), (1, 0), (1, 1), (0.5, 0.5))]
    ends = [F.col(f"e.{c}") for c in ENDS]
    away = F.struct(*[point_segment_distance(x, y, *ends).alias(f"c{k}") for k, (x, y) in enumerate(places)])
    nearest = [F.min_by(nearest_on_segment(x, y, *ends), F.col(f"away.c{k}")).alias(f"_v{k}") for k, (x, y) in enumerate(places)]
    edges = found.withColumn("away", away).groupBy("_cell").agg(F.collect_list(F.struct("away", "e", "zone")).alias("_edges"), *nearest)

    def reach(v: Column) -> Column:
        return F.struct(*[(F.hypot(x - v["x"], y - v["y"]) * F.lit(1 + 1e-9) + F.lit(1e-12)).alias(f"c{k}") for k, (x, y) in enumerate(places[:4])])

    def kept(edge: Column) -> Column:
        def closer(r: Column) -> Column:
            a = edge["away"]
            return (a["c0"] <= r["c0"]) | (a["c1"] <= r["c1"]) | (a["c2"] <= r["c2"]) | (a["c3"] <= r["c3"])

        return (F.col("_cell.level") == TOP - 1) | F.forall("_reach", closer)

    edges = edges.select("_cell", "_edges", F.array(*[reach(F.col(f"_v{k}")) for k in range(len(places))]).alias("_reach"))
    return edges.select("_cell", F.transform(F.filter("_edges", kept), lambda c: F.struct(c["e"].alias("e"), c["zone"].alias("zone"))).alias("_edges"))


def nearest_zones(points: DataFrame, index: ZoneIndex, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Points outside all zones with the nearest one: zone_pos, id_zone and distance_deg.

    Distances are planar, in degrees, to the closed zone; ties go to the smallest zone_pos.
    Coordinates must be finite.  The smallest cells are as large as those of ``index``.
    """
    columns = [F.col(f"`{c}`") for c in points.columns]

    def place(c: str, origin: float) -> Column:
        at = F.floor((F.col(c) - F.lit(origin)) / F.lit(index.cell_size))
        return F.greatest(F.least(at, F.lit(FARTHEST)), F.lit(-FARTHEST)).cast("long")

    def looked_up(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if index.broadcast else table

    held = written_once(_edge_cells(index), "edge-cells")
    search = written_once(_search_cells(held), "search-cells")
    row, col = F.col("_row"), F.col("_col")
    levels = F.explode(F.array(*[_cell(F.lit(n), _up(row, n), _up(col, n)) for n in range(TOP)])).alias("cell")
    placed = points.withColumns({"_row": place(lat, index.min_lat), "_col": place(lng, index.min_lng)}).select(*columns, levels)
    placed = written_once(placed.join(looked_up(search.select("cell")), "cell").select(*columns, F.col("cell").alias("_cell")), "unzoned-points")

    # A fixed number of partitions: few bytes of cells stand for much work.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    used = search.join(placed.select(F.col("_cell").alias("cell")).distinct(), "cell", "left_semi").repartition(tasks, "cell")
    candidates = written_once(_nearest_edges(used, held, index), "nearest-edges")

    def measured(c: Column) -> Column:
        distance = point_segment_distance(F.col(lng), F.col(lat), *[c["e"][k] for k in ENDS])
        return F.struct(distance.alias("distance_deg"), c["zone"]["zone_pos"].alias("zone_pos"), c["zone"]["id_zone"].alias("id_zone"))

    # A generator keeps the distances from being computed again for each column.
    best = F.explode(F.array(F.array_min(F.transform("_edges", measured)))).alias("_best")
    return placed.join(looked_up(candidates), "_cell").select(*columns, best).select(*columns, "_best.zone_pos", "_best.id_zone", "_best.distance_deg")
