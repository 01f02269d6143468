"""Crawl bookkeeping and season-table extraction over stored page fetches.

Cheap JVM-side tests run before any Python: only usable fetches are parsed,
and only pages whose markup mentions the index table class are scanned for
links. The HTML is parsed once per page by ``mapInArrow``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelake.functions.names import canonical_team
from leaguelake.sources import html as H

def is_usable() -> Column:
    """Whether a fetch returned a page: status 200 with a body. Never NULL."""
    return F.coalesce(F.col("status") == 200, F.lit(False)) & F.col("html").isNotNull()


def usable(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def latest_fetch_per_url(pages: DataFrame) -> DataFrame:
    """The latest usable fetch of each URL (greatest fetched_at, then page_id).

    One keyed aggregation; map-side combining keeps one fetch per URL and task
    before the shuffle.
    """
    cols = ["page_id", "url", "status", "fetched_at", "content_type", "html"]
    best = F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id"))
    return usable(pages).groupBy("url").agg(best.alias("p")).select(*[f"p.{c}" for c in cols])


def page_fetch_report(pages: DataFrame) -> DataFrame:
    """Per URL: fetches, usable fetches, the latest status and whether it never worked."""
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    g = (pages.select("url", "page_id", "status", "fetched_at", ok.alias("ok"))
         .groupBy("url")
         .agg(F.count(F.lit(1)).alias("fetches"),
              F.count(F.when(F.col("ok"), 1)).alias("ok_fetches"),
              F.max_by(F.struct("status"), F.struct("fetched_at", "page_id")).alias("last")))
    return g.select("url", "fetches", "ok_fetches", F.col("last.status").alias("last_status"),
                    (F.col("ok_fetches") == 0).alias("failed"))


def page_content_changes(pages: DataFrame) -> DataFrame:
    """Consecutive usable fetches of a URL whose content differs.

    Only a SHA-256 digest of each page travels through the shuffle, not the page.
    """
    u = usable(pages).select("url", "page_id", "fetched_at", F.sha2("html", 256).alias("digest"))
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    u = u.withColumn("prev_digest", F.lag("digest").over(order)) \
         .withColumn("old_page_id", F.lag("page_id").over(order))
    return (u.where(F.col("prev_digest").isNotNull() & (F.col("prev_digest") != F.col("digest")))
            .select("url", "old_page_id", F.col("page_id").alias("new_page_id"),
                    F.col("fetched_at").alias("changed_at")))


def season_label(url_col) -> "F.Column":
    """The season as the last seven characters (code points) of the URL."""
    u = F.col(url_col) if isinstance(url_col, str) else url_col
    return F.when(F.length(u) < 7, u).otherwise(F.substring(u, -7, 7))


def full_season_label(url: str) -> Column:
    """The text after the last underscore of the URL, which keeps labels of any length whole."""
    return F.when(F.col(url).contains("_"), F.substring_index(url, "_", -1))


def season_label_from_url(pages: DataFrame) -> DataFrame:
    return pages.select("url").distinct().select("url", season_label("url").alias("season"))


def index_season_links(pages: DataFrame) -> DataFrame:
    """Season links of every usable fetch of a competition index page. Malformed links have no target."""
    candidates = usable(pages).where(F.col("html").contains(H.INDEX_CLASS_PREFIX)) \
                              .select("page_id", "url", "html")
    return candidates.mapInArrow(H.links_batches, H.LINKS_SCHEMA)


def latest_fetches(pages: DataFrame) -> DataFrame:
    """(url, page_id, fetched_at) of the latest usable fetch of each URL, without its HTML."""
    best = F.max(F.struct("fetched_at", "page_id"))
    return usable(pages).groupBy("url").agg(best.alias("p")).select("url", "p.page_id", "p.fetched_at")


def _latest_index_links(pages: DataFrame) -> DataFrame:
    return index_season_links(pages).where("target IS NOT NULL").join(latest_fetches(pages), "page_id", "left_semi")


def follow_season_links(pages: DataFrame) -> DataFrame:
    """Each season-link target with the latest usable fetch of that exact URL."""
    links = _latest_index_links(pages).groupBy("target").agg(F.count(F.lit(1)).alias("links"))
    latest = latest_fetches(pages).withColumnRenamed("url", "target")
    return links.join(latest, "target").select("target", "page_id", "fetched_at", "links")


def missing_season_pages(pages: DataFrame) -> DataFrame:
    """Season-link targets never fetched successfully, with attempts and last status."""
    targets = _latest_index_links(pages).select("target").distinct()
    fetched = (pages.select(F.col("url").alias("target"), "page_id", "status", "fetched_at",
                            ((F.col("status") == 200) & F.col("html").isNotNull()).alias("ok"))
               .groupBy("target")
               .agg(F.count(F.lit(1)).alias("attempts"),
                    F.count(F.when(F.col("ok"), 1)).alias("ok_fetches"),
                    F.max_by(F.struct("status"), F.struct("fetched_at", "page_id")).alias("last")))
    j = targets.join(fetched, "target", "left")
    return (j.where(F.coalesce(F.col("ok_fetches"), F.lit(0)) == 0)
            .select("target", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
                    F.col("last.status").alias("last_status")))


def parse_tables(pages: DataFrame) -> DataFrame:
    """Every HTML table of the given fetches, with probes and grid (one Python pass)."""
    return pages.select("page_id", "url", "html").mapInArrow(H.tables_batches, H.TABLES_SCHEMA)


def html_table_inventory(pages: DataFrame) -> DataFrame:
    t = parse_tables(usable(pages))
    return t.select("page_id", "table_idx", "table_class", "th1_text", "th2_text", "th3_html",
                    "th4_html", "n_rows", "n_cols")


def html_table_grids(pages: DataFrame) -> DataFrame:
    return parse_tables(usable(pages)).select("page_id", "table_idx", "header", "body")


Probe = Callable[[str], Column]


@dataclass(frozen=True)
class TableRule:
    """A kind of table to look for: whether a table qualifies, given a function that returns its
    markup probes and grid by name, and which ones of a page are kept: first, last or all."""

    test: Callable[[Probe], Column]
    keep: str = "first"


def mentions(probe: Column, text: str) -> Column:
    return F.coalesce(probe.contains(text), F.lit(False))


def header_is(*texts: str) -> Callable[[Probe], Column]:
    """Tables whose header has exactly these texts, in this order and any letter case."""
    wanted = F.array(*[F.lower(F.lit(text)) for text in texts])
    return lambda probe: F.transform(probe("header"), F.lower).eqNullSafe(wanted)


#: The four kinds of league table. scorers: the third-child ``th`` mentions ``oles``, or else
#: the fourth-child one does; results: the row-leading ``th`` text mentions both ``ocal`` and
#: ``isitante``; historical_position: a ``wikitable`` with at least 10 body rows and 17 columns;
#: classification: the first row's second cell is a ``th`` mentioning ``quipo``, with at least
#: 10 body rows.
LEAGUE_TABLES = {
    "scorers": TableRule(lambda t: mentions(t("th3_html"), "oles") | mentions(t("th4_html"), "oles")),
    "results": TableRule(lambda t: mentions(t("th1_text"), "ocal") & mentions(t("th1_text"), "isitante"), keep="last"),
    "historical_position": TableRule(lambda t: mentions(t("table_class"), "wikitable") & (t("n_rows") >= 10) & (t("n_cols") >= 17)),
    "classification": TableRule(lambda t: mentions(t("th2_text"), "quipo") & (t("n_rows") >= 10)),
}


def table_kinds(tables: DataFrame, rules: Mapping[str, TableRule] = LEAGUE_TABLES) -> DataFrame:
    """Explode each table into the kinds its markup qualifies for."""
    kinds = F.array_compact(F.array(*[F.when(rule.test(F.col), F.lit(k)) for k, rule in rules.items()]))
    return tables.withColumn("kind", F.explode(kinds))


def classify_tables(pages: DataFrame) -> DataFrame:
    inv = html_table_inventory(pages)
    return table_kinds(inv).select("page_id", "table_idx", "kind")


def pick_tables_per_kind(pages: DataFrame) -> DataFrame:
    """Per page and kind: the table the raw store keeps (first, but last for results)."""
    c = classify_tables(pages)
    g = c.groupBy("page_id", "kind").agg(F.min("table_idx").alias("lo"), F.max("table_idx").alias("hi"),
                                         F.count(F.lit(1)).alias("n_matches"))
    return g.select("page_id", "kind",
                    F.when(F.col("kind") == "results", F.col("hi")).otherwise(F.col("lo"))
                    .alias("table_idx"), "n_matches")


def _kept_tables(kind: str, rule: TableRule) -> Column:
    """The tables of ``kind`` that are kept of a page, in an array."""
    found = F.filter("tables", lambda t: rule.test(lambda name: t[name]))
    if rule.keep != "all":
        found = F.slice(found, -1 if rule.keep == "last" else 1, 1)
    return F.transform(found, lambda t: F.struct(
        F.lit(kind).alias("kind"), t["table_idx"].alias("table_idx"), t["header"].alias("header"), t["body"].alias("body")))


#: What is kept of a parsed fetch.
PARSED_FETCH = ("url string, page_id bigint, fetched_at timestamp, title string, targets array<string>, "
                "tables array<struct<kind:string, table_idx:int, header:array<string>, body:array<array<string>>>>")


def parse_fetches(pages: DataFrame, rules: Mapping[str, TableRule] = LEAGUE_TABLES) -> DataFrame:
    """Title, season links and kept tables of every usable fetch. ``rules`` name the kinds of table.

    Each page is parsed once, where it is read; its HTML goes no further.
    """
    parsed = usable(pages).select("url", "page_id", "fetched_at", "html").mapInArrow(H.fetch_batches, H.FETCH_SCHEMA)
    return parsed.withColumn("tables", F.concat(*[_kept_tables(kind, rule) for kind, rule in rules.items()]))


def _leagues(latest: DataFrame) -> DataFrame:
    """(url, competition) of every season page, from the latest fetches (url, title, targets)."""
    links = latest.select(F.explode("targets").alias("target"), F.struct("url", F.coalesce("title", "url").alias("name")).alias("index"))
    return links.groupBy(F.col("target").alias("url")).agg(F.min("index")["name"].alias("competition"))


def latest_parsed(fetches: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest of the parsed fetches of each URL, with all or some ``columns``."""
    names = columns or [c for c in fetches.columns if c != "url"]
    best = F.max_by(F.struct(*names), F.struct("fetched_at", "page_id"))
    return fetches.where("url IS NOT NULL").groupBy("url").agg(best.alias("p")).select("url", "p.*")


def season_tables(fetches: DataFrame) -> DataFrame:
    """The kept tables of every season page, given all parsed fetches so far.

    The latest fetch of each URL counts. Season pages are those that an index page links
    to; ``competition`` is the title of that index page (its URL if it has none), of the
    smallest URL if there are several.
    """
    # Both sides of the join read the same plan, so Spark parses and shuffles the fetches once.
    latest = latest_parsed(fetches, ["page_id", "title", "targets", "tables"])
    return latest.join(_leagues(latest), "url").select(
        "url", season_label("url").alias("season"), "competition", "page_id", F.inline("tables"))


def season_pages(fetches: DataFrame) -> DataFrame:
    """(url, season, competition, page_id) of every season page, without reading any table."""
    latest = latest_parsed(fetches, ["page_id", "title", "targets"])
    return latest.join(_leagues(latest), "url").select("url", season_label("url").alias("season"), "competition", "page_id")


def extract_season_tables(pages: DataFrame) -> DataFrame:
    """Standings, results, positions and scorers tables of every season page."""
    return season_tables(parse_fetches(pages)).select("url", "season", "kind", "table_idx", "header", "body")


def season_grounds(pages: DataFrame, header: Sequence[str] = ("Club", "Estadio", "Aforo")) -> DataFrame:
    """Every club's ground and its capacity on each season page, from the tables with this header.

    Clubs have canonical names; rows without one are dropped, and of a club's repeated rows
    the first on the page counts. A capacity that isn't a plain number is unknown.
    """
    fetches = parse_fetches(pages, {"grounds": TableRule(header_is(*header), keep="all")})
    rows = season_tables(fetches).select("url", "competition", "season", "table_idx", F.posexplode("body").alias("at", "r"))
    named = rows.select("url", "competition", "season", canonical_team(F.get("r", F.lit(0))).alias("club"), F.struct(
        "table_idx", "at", F.get("r", F.lit(1)).alias("ground"), F.get("r", F.lit(2)).alias("capacity")).alias("x"))
    first = named.where("club <> ''").groupBy("url", "competition", "season", "club").agg(F.min("x").alias("x"))
    capacity = F.when(F.col("x.capacity").rlike("^[0-9]+$"), F.col("x.capacity")).try_cast("bigint")
    return first.select("url", "competition", "season", "club", "x.ground", capacity.alias("capacity"))


def season_table_revisions(pages: DataFrame) -> DataFrame:
    """Every cell of a season page's league tables that differs from the fetch before.

    Tables are chosen from each fetch alone. Blank and missing cells, rows and tables are
    all NULL. Only pages with more than one fetch are compared.
    """
    fetches = parse_fetches(pages).where("url IS NOT NULL")
    seasons = _leagues(latest_parsed(fetches, ["title", "targets"])).select("url")
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    pairs = fetches.join(seasons, "url", "left_semi").select(
        "url", F.col("page_id").alias("new_page_id"), F.col("fetched_at").alias("changed_at"), F.col("tables").alias("new"),
        F.lag("page_id").over(order).alias("old_page_id"), F.lag("tables").over(order).alias("old")).where("old_page_id IS NOT NULL")

    def body(tables: str) -> Column:
        found = F.filter(tables, lambda t: t["kind"] == F.col("kind"))
        return F.coalesce(F.get(found, F.lit(0))["body"], F.array().cast("array<array<string>>"))

    keys = ["url", "kind", "old_page_id", "new_page_id", "changed_at"]
    kinds = pairs.withColumn("kind", F.explode(F.array(*map(F.lit, LEAGUE_TABLES))))
    bodies = kinds.select(*keys, body("old").alias("old"), body("new").alias("new")).where("old <> new")
    rows = bodies.select(*keys, F.posexplode(F.arrays_zip("old", "new")).alias("row", "r")).where("NOT r.old <=> r.new")
    line = [F.coalesce(F.col(f"r.{side}"), F.array().cast("array<string>")).alias(side) for side in ("old", "new")]
    cells = rows.select(*keys, "row", *line).select(*keys, "row", F.posexplode(F.arrays_zip("old", "new")).alias("col", "c"))
    return cells.where("NOT c.old <=> c.new").select(
        "url", "kind", "old_page_id", "new_page_id", (F.col("row") + 1).alias("row_no"), (F.col("col") + 1).alias("col_no"),
        F.col("c.old").alias("old_value"), F.col("c.new").alias("new_value"), "changed_at")
