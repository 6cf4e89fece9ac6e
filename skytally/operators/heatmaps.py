"""Plot-ready point layers that give each location map coordinates and one of 256 colours."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.drawing.colors import NUM_COLORS
from skytally.functions.cells import TOLERANCE, evaluate_once, snap_to_zero
from skytally.functions.sphere import has_valid_coordinates, parse_coordinates
from skytally.functions.times import calendar_month, extract_year
from skytally.layout import LOCATION_COLUMNS
from skytally.operators.groups import number_large_groups, with_group_totals
from skytally.operators.means import location_means, mean_columns
from skytally.storage.scratch import checkpoint_reliably

POINT_COLUMNS = ("x", "y")
SCALE_COLUMNS = ("lo", "hi", "scaled", "color_index")
POINTS_PER_PAGE = 4096


def filter_mappable(df: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``, and keep only the rows with valid coordinates.

    Apply after aggregating: the filter is not pushed down, so parsing happens once per group.
    """
    point = F.struct(
        *[value.alias(name) for name, value in parse_coordinates().items()]
    )
    parsed = df.withColumn("_point", evaluate_once(point))
    return parsed.select(*df.columns, "_point.*").filter(has_valid_coordinates())


def with_colors(
    points: DataFrame, layer: Sequence[str], identity: Sequence[str] = LOCATION_COLUMNS
) -> DataFrame:
    """Min-max scale each ``value`` within its layer and add the `SCALE_COLUMNS`.

    A layer with constant values gets the first colour, and a null value gets a null colour.
    """
    bounds = {"lo": (F.min("value"), F.min), "hi": (F.max("value"), F.max)}
    return _apply_color_scale(with_group_totals(points, layer, identity, **bounds))


def _apply_color_scale(points: DataFrame) -> DataFrame:
    value = F.col("value")
    low = F.col("lo")
    span = F.col("hi") - F.col("lo")
    scaled = F.when(span < TOLERANCE, 0.0).otherwise((value - low) / span)
    color = F.least(
        F.floor(F.col("scaled") * NUM_COLORS + TOLERANCE), F.lit(NUM_COLORS - 1)
    )
    return points.withColumn("scaled", F.when(value.isNotNull(), scaled)).withColumn(
        "color_index", F.when(value.isNotNull(), color.cast("int"))
    )


def _with_field_ranges(points: DataFrame) -> DataFrame:
    """Add ``lo`` and ``hi`` per field. Fields are few, so a scalar subquery map avoids a join."""
    bounds = F.struct(F.min("value").alias("lo"), F.max("value").alias("hi"))
    ranges = points.groupBy("field").agg(bounds.alias("ends")).coalesce(1)
    bounds_by_field = ranges.agg(
        F.map_from_entries(F.collect_list(F.struct("field", "ends")))
    ).scalar()
    return points.select("*", F.inline(F.array(bounds_by_field[F.col("field")])))


def _with_window_ranges(points: DataFrame, layer: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*layer)
    return points.withColumns(
        {"lo": F.min("value").over(window), "hi": F.max("value").over(window)}
    )


def title() -> Column:
    """Return the heatmap title for the ``field`` column."""
    return F.concat("field", F.lit(" Heatmap"))


def field_points(
    monthly: DataFrame, fields: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per location and ``field``, with the mean of its monthly means as ``value``.

    ``n_rows`` and ``n_months`` count the location's source rows and months.
    """
    keys = [*within, *LOCATION_COLUMNS]
    counts = F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_months")
    means = monthly.groupBy(*keys).agg(*counts, *mean_columns(fields))
    return means.unpivot([*keys, "n_rows", "n_months"], list(fields), "field", "value")


def heatmap(
    monthly: DataFrame,
    fields: Sequence[str],
    within: Sequence[str] = (),
    assume_small_groups: bool = False,
) -> DataFrame:
    """Build a titled layer of all locations per field, each with its own colour scale.

    Set ``assume_small_groups`` only if the means of every ``within`` group fit in a single task.
    """
    layer = [*within, "field"]
    if not within:
        colored = _apply_color_scale(_with_field_ranges(field_points(monthly, fields)))
    elif assume_small_groups:
        points = field_points(monthly.repartition(*within), fields, within)
        colored = _apply_color_scale(_with_window_ranges(points, layer))
    else:
        colored = with_colors(field_points(monthly, fields, within), layer)
    return colored.withColumns({"title": title(), **parse_coordinates()}).select(
        *layer,
        *LOCATION_COLUMNS,
        "n_rows",
        "n_months",
        "title",
        *POINT_COLUMNS,
        "value",
        *SCALE_COLUMNS,
    )


def averages_heatmap(averages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build a layer per run and field from parsed averages lines, with one point per line.

    The text format has no labels, so ``fields`` names the values of each inner list by position.
    """

    def extract_field_values(index: int, field: str) -> Column:
        months_with_field = F.filter("months", lambda month: F.size(month) > index)
        values = F.transform(months_with_field, lambda month: month[index])
        return F.struct(F.lit(field).alias("field"), values.alias("values"))

    non_null = F.array_compact("values")
    total = F.aggregate(non_null, F.lit(0.0), lambda acc, value: acc + value)
    per_field = F.inline(
        F.array(*[extract_field_values(*pair) for pair in enumerate(fields)])
    )
    points = checkpoint_reliably(
        averages.select("run_id", "line_no", *LOCATION_COLUMNS, per_field)
        .filter(F.size("values") > 0)
        .withColumns(
            {
                "value": F.try_divide(total, F.size(non_null)),
                "title": title(),
                **parse_coordinates(),
            }
        )
        .select("run_id", "line_no", "field", "title", *POINT_COLUMNS, "value")
    )
    return with_colors(points, ["run_id", "field"], identity=["line_no"])


def nest_layers(
    points: DataFrame, layer: Sequence[str], position_col: str
) -> DataFrame:
    """Return one record per layer and ``page``, with a ``points`` array sorted by position.

    ``position_col`` must hold integers that are unique within a layer, which bounds the page size.
    """
    value_columns = [
        name for name in points.columns if name not in (*layer, position_col)
    ]
    page = F.expr(f"{position_col} div {POINTS_PER_PAGE}").alias("page")
    nested = F.sort_array(F.collect_list(F.struct(position_col, *value_columns)))
    return points.groupBy(*layer, page).agg(nested.alias("points"))


def explode_layers(layers: DataFrame) -> DataFrame:
    """Flatten nested layers to one row per point. This is the inverse of `nest_layers`."""
    return layers.select("*", F.inline("points")).drop("page", "points")


def field_layers(monthly: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build a nested layer per field, with every location's mean ordered by lat and lon.

    Locations are numbered and paginated once, and each page is then exploded by field.
    """
    means = F.transform(F.array(*fields), snap_to_zero).alias("means")
    locations = location_means(monthly, fields).select(*LOCATION_COLUMNS, means)
    pages = nest_layers(
        number_large_groups(locations, [], LOCATION_COLUMNS).drop("group_size"),
        [],
        "pos",
    )
    field_pages = pages.select(
        "*", F.posexplode(F.lit(list(fields))).alias("place", "field")
    )
    points_sql = "transform(points, it -> struct(it.pos, it.lat, it.lon, it.means[place] AS value))"
    return field_pages.selectExpr("field", "page", f"{points_sql} AS points")


def geo_points(df: DataFrame) -> DataFrame:
    """Return each location's parsed coordinates, ``mappable`` flag and distinct station count.

    ``n_spellings`` counts the raw lat/lon pairs that parse to the same mappable point.
    """
    points = (
        df.groupBy(*LOCATION_COLUMNS)
        .agg(F.count_distinct("station").alias("n_stations"))
        .withColumns(parse_coordinates())
        .withColumn("mappable", has_valid_coordinates())
    )
    # Include the count in the salt so both join sides need the same aggregate and share a scan.
    salt_columns = [*LOCATION_COLUMNS, "n_stations"]
    counted = with_group_totals(
        points, POINT_COLUMNS, salt_columns, n=(F.count("*"), F.sum)
    )
    n_spellings = F.when(F.col("mappable"), F.col("n")).alias("n_spellings")
    return counted.select(
        *LOCATION_COLUMNS, *POINT_COLUMNS, "mappable", "n_stations", n_spellings
    )


def monthly_frames(monthly: DataFrame) -> DataFrame:
    """Build a temperature layer per month, with a shared colour scale for animation."""
    points = filter_mappable(monthly).selectExpr(
        "month", *LOCATION_COLUMNS, *POINT_COLUMNS, "temperature AS value"
    )
    return with_colors(points, layer=[])


def yearly_change(monthly: DataFrame) -> DataFrame:
    """Compute each mappable location's year-over-year temperature change over matching months."""
    month_window = Window.partitionBy(
        *LOCATION_COLUMNS, calendar_month("month")
    ).orderBy("year")
    is_consecutive = F.lag("year").over(month_window) == F.col("year") - 1
    change = F.when(
        is_consecutive, F.col("temperature") - F.lag("temperature").over(month_window)
    )
    yearly = (
        monthly.withColumn("year", extract_year("month"))
        .withColumn("change", change)
        .dropna(subset="change")
        .groupBy("year", *LOCATION_COLUMNS)
        .agg(
            F.count("*").cast("int").alias("n_months"),
            snap_to_zero(F.avg("change")).alias("change"),
        )
    )
    return filter_mappable(yearly).select(
        "year", *LOCATION_COLUMNS, *POINT_COLUMNS, "n_months", "change"
    )


def extreme_locations(monthly: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` warmest and coldest locations, breaking ties by lat, then lon.

    Spark applies the limit in each task before the shuffle, so no task sorts a whole month.
    """
    mean = F.round("temperature", 9)
    sort_key = F.when(F.col("side") == "warmest", -mean).otherwise(mean)
    rank_window = Window.partitionBy("month", "side").orderBy(
        sort_key, *LOCATION_COLUMNS
    )
    return (
        monthly.withColumn("side", F.explode(F.lit(["warmest", "coldest"])))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("month", "side", "place", *LOCATION_COLUMNS, "temperature", "n")
    )
