"""From landed JSON Lines to typed observations, and the optional clean-up steps.

Bodies are parsed once with ``from_json`` under a declared schema whose
leaves are all text, so a number written as a string, an ``n/a`` or a
missing object never fails a row; one conversion rule then types them.
A body counts as a JSON object only when ``json_object_keys`` can read its
outermost object completely; anything else (truncated text, a bare value)
gives a row whose measurements are all null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwind.functions.convert import CONVERTERS
from sunwind.schemas import ENVELOPE_SCHEMA, FIELD_MAP, MEASUREMENT_COLUMNS, OBSERVATION_COLUMNS

BLANK = r"^\s*$"


def is_blank(text: Column) -> Column:
    """True for empty text or text made only of white space."""
    return text.rlike(BLANK)


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object and nothing after it.

    ``json_object_keys`` reads the outermost object and fails on truncated
    text or a bare value.  As the only element of an array the text must also
    be complete, so an object followed by anything else does not count.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.json_object_keys(text).isNotNull() & F.coalesce(alone, F.lit(False)) & text.rlike(r"\}\s*$")


# Everything up to a number outside quotes, then the number.
_BARE_NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_as_text(json: Column) -> Column:
    """The JSON text with every number as a marked string, so that its characters survive the parser."""
    return F.regexp_replace(json, _BARE_NUMBER, r'$1"\\u0001$2"')


def as_written(leaf: Column) -> Column:
    """The text of a parsed leaf without the marks of its numbers; those inside lists and objects lose their quotes."""
    return (
        F.when(leaf.startswith("\x01"), F.substr(leaf, F.lit(2)))
        .when(leaf.rlike(r"^[\[{]"), F.regexp_replace(leaf, r'"\\u0001([^"]*)"', "$1"))
        .otherwise(leaf)
    )


def parse_envelope(body: Column) -> Column:
    """The envelope struct with text leaves; null unless the body is a JSON object."""
    return F.when(is_json_object(body), F.from_json(numbers_as_text(body), ENVELOPE_SCHEMA))


def leaves_of(envelope: Column) -> dict[str, Column]:
    """The seven measurement leaves of a parsed envelope, under flat names, as text."""
    data = envelope.getField("_airbyte_data")
    out = {}
    for name, path in FIELD_MAP.items():
        leaf = data
        for part in path.split("."):
            leaf = leaf.getField(part)
        out[name] = as_written(leaf)
    return out


def convert_leaves(leaves: dict[str, Column]) -> dict[str, Column]:
    """Typed measurements from their text leaves (see ``functions.convert``)."""
    return {name: CONVERTERS[name](leaf) for name, leaf in leaves.items()}


def non_blank(lines: DataFrame, body: str = "body") -> DataFrame:
    return lines.where(~is_blank(F.col(body)))


PARSED = "_envelope"
LEAVES = "_leaves"


def with_parsed(df: DataFrame, parsed: Column, name: str = PARSED) -> DataFrame:
    """Add the parsed payload as its own column, computed once per row.

    Fields read from that column in later projections would otherwise be
    inlined back into one parse per field, and any filter on them pushed
    below the parse with another copy of it.  The payload is therefore
    produced by a generator (``explode`` of a one-element array, so exactly
    one output row per input row, a null payload included): Spark keeps
    filters on a generator's output above it, so each body is parsed once.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def flatten_envelope(lines: DataFrame, key: str = "line_id", body: str = "body") -> DataFrame:
    """``key`` and the seven envelope leaves as text, for every non-blank line."""
    parsed = with_parsed(non_blank(lines, body), parse_envelope(F.col(body)))
    leaves = leaves_of(F.col(PARSED))
    return parsed.select(key, *[leaves[c].alias(c) for c in MEASUREMENT_COLUMNS])


def cast_measurements(flat: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Convert the seven text leaves of ``flat`` to long, double and int; bad values become null."""
    typed = convert_leaves({c: F.col(c) for c in MEASUREMENT_COLUMNS})
    return flat.select(*keep, *[typed[c].alias(c) for c in MEASUREMENT_COLUMNS])


def site_of_history_path(path: Column) -> Column:
    """The folder right after ``history/`` in a history path, unchanged."""
    return F.regexp_extract(path, r"(?:^|/)history/([^/]+)/", 1)


def tag_site(lines: DataFrame, site: str | Column | None = None, path: str = "file_path") -> DataFrame:
    """Stamp lines with the site of their feed: a literal, a column, or the history folder."""
    if site is None:
        value = site_of_history_path(F.col(path))
    elif isinstance(site, str):
        value = F.lit(site)
    else:
        value = site
    return lines.withColumn("site", value)


def refine_lines(lines: DataFrame, body: str = "value", site: str = "site", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns and typed observations, one row per non-blank line; lines that are not objects give null measurements.

    The leaves' texts are made once per row.  Repeated in every conversion,
    they give more code than the JVM takes in one method, and rows are then
    interpreted.
    """
    parsed = with_parsed(non_blank(lines, body), parse_envelope(F.col(body)))
    texts = F.struct(*[leaf.alias(name) for name, leaf in leaves_of(F.col(PARSED)).items()])
    flat = with_parsed(parsed, texts, LEAVES)
    typed = convert_leaves({c: F.col(LEAVES).getField(c) for c in MEASUREMENT_COLUMNS})
    return flat.select(
        *keep, *[typed[c].alias(c) for c in MEASUREMENT_COLUMNS], F.col(site).cast("string").alias("site")
    )


def unparseable_lines(lines: DataFrame, body: str = "body") -> DataFrame:
    """Lines that are not one complete JSON object, with reason ``empty`` or ``malformed``."""
    text = F.col(body)
    reason = F.when(is_blank(text), F.lit("empty")).when(~is_json_object(text), F.lit("malformed"))
    return (
        lines.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("line_id", "site", "file_path", "line_no", "reason")
    )


# --- stacking, completeness and de-duplication -----------------------------------


def stack_by_name(frames: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union many DataFrames by column name, duplicates kept.

    The unions form a balanced tree, so each input is analysed through
    log2(n) unions rather than n, which keeps plans of hundreds of inputs
    quick to build.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to stack")
    while len(frames) > 1:
        paired = []
        for i in range(0, len(frames) - 1, 2):
            paired.append(frames[i].unionByName(frames[i + 1], allowMissingColumns=allow_missing))
        if len(frames) % 2:
            paired.append(frames[-1])
        frames = paired
    return frames[0]


def union_sites(feeds: Iterable[DataFrame]) -> DataFrame:
    """Stack per-site feeds by column name, duplicates kept."""
    feeds = [feed.select(*OBSERVATION_COLUMNS) for feed in feeds]
    if not feeds:
        raise ValueError("union_sites needs at least one input")
    return stack_by_name(feeds)


def union_batch_stream(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Stack batch and stream rows by name; columns one side lacks are null on its rows."""
    return batch.unionByName(stream, allowMissingColumns=True)


def drop_incomplete(df: DataFrame, required: Sequence[str] = ("site", "dt")) -> DataFrame:
    """Rows with every required column present; nulls elsewhere do not matter."""
    return df.dropna(how="any", subset=list(required))


SURVIVOR_ORDER = ["lat", "lon", "temp", "humidity", "wind_speed", "clouds"]


def dedupe(
    df: DataFrame,
    keys: Sequence[str] = ("site", "dt"),
    order: Sequence[str] = tuple(SURVIVOR_ORDER),
    priority: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the first by ``priority`` then ``order``, each ascending, nulls last.

    Rows with a null key pass unchanged, repeats kept.  The survivor is
    chosen by an aggregate (the minimum of a struct that ranks nulls last);
    groups are single (site, second) pairs, so a hot site spreads over many
    tasks.  Rows are dealt by key first: Spark sorts for such an aggregate, and
    a task that reads a packed file would else hold all of its rows unpacked.
    """
    keys = list(keys)
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    # A row with a null key is a group of its own.
    numbered = df.withColumn("_own_group", F.when(has_null, F.monotonically_increasing_id()))
    rank_cols = ([priority] if priority else []) + list(order)
    others = [c for c in df.columns if c not in keys and c not in rank_cols]
    fields = []
    for c in rank_cols:
        fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    fields += [F.col(c) for c in others]
    dealt = numbered.repartition(*keys, "_own_group")
    survivors = dealt.groupBy(*keys, "_own_group").agg(F.min(F.struct(*fields)).alias("_first"))
    restored = survivors.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rank_cols + others])
    return restored.select(*df.columns)


def dedupe_observations(df: DataFrame) -> DataFrame:
    """One observation per site and second, survivor by lat, lon, temp, humidity, wind_speed, clouds."""
    return dedupe(df, ("site", "dt"), SURVIVOR_ORDER)
