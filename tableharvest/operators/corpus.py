"""Audits over a table of repository documents ``(path, text)``.

Files are split into numbered lines once; every audit (security rules,
Markdown links and anchors, function documentation) is a column expression
or a partitioned window over those lines.  A file's lines stay with the file
(windows partition by ``path``), so the work grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableharvest.functions import text
from tableharvest.session import materialize

DEFAULT_EXTENSIONS = ("R", "md", "yml")
LINK_PATTERN = r"\[([^\]]+)\]\(([^)]+)\)"
HEADING_PREFIX = r"^#{1,6}\s+"
DEFINITION_PATTERN = r"^\s*([A-Za-z.][A-Za-z0-9._]*)\s*<-\s*function\s*\("
DOC_LINE_PATTERN = "^#'"  # an indented comment documents nothing
NO_SUMMARY = "No description available."
EXTERNAL_TARGET = r"^(https?:|mailto:|tel:)"

# Security rules: (severity, category, pattern).  Patterns are Java regular
# expressions applied case-sensitively to each line of an R file.
RULES = (
    ("critical", "dynamic_eval", r"eval\s*\(\s*parse\s*\("),
    ("critical", "tls_disabled", r"ssl_verifypeer\s*=\s*(FALSE|0)"),
    ("high", "system_call", r"\bsystem2?\s*\("),
    ("high", "insecure_http", r"http://"),
    ("medium", "setwd_call", r"setwd\s*\("),
    ("medium", "download_file", r"download\.file\s*\("),
)
# Namespace URLs that are not insecure transport.
HTTP_EXEMPT_PATTERN = r"openxmlformats|purl\.org|w3\.org"
# Applies only where the same top-level folder holds an app.
PUBLIC_APP_RULE = ("high", "runapp_public_http", r"host\s*=\s*\"0\.0\.0\.0\"")
APP_MARKERS = ("shinyApp(", "runApp(")


def _extension_is(path, extensions) -> F.Column:
    return text.path_extension(path).isin([e.lower() for e in extensions])


def corpus_lines(docs: DataFrame, extensions=DEFAULT_EXTENSIONS) -> DataFrame:
    """``(path, line_no, line)`` of the chosen files; CRLF becomes LF, no line after a final break."""
    chosen = docs.where(_extension_is(F.col("path"), extensions))
    parts = chosen.select("path", F.split(F.col("text"), r"\r?\n", -1).alias("_lines"))
    exploded = parts.select("path", F.posexplode("_lines").alias("_i", "line"), F.size("_lines").alias("_n"))
    last_empty = (F.col("_i") == F.col("_n") - 1) & (F.col("line") == "")
    return exploded.where(~last_empty).select(
        "path", (F.col("_i") + 1).cast("int").alias("line_no"), "line"
    )


def top_folder(path) -> F.Column:
    return F.regexp_extract(path, r"^([^/]*)", 1)


def rule_findings(docs: DataFrame) -> DataFrame:
    """One finding per (R line, matching rule); the detail is the trimmed line.

    The rule on public apps holds only in folders with an app; its matches alone
    are joined to those folders, so no other line is shuffled.
    """
    hits = []
    for severity, category, pattern in (*RULES, PUBLIC_APP_RULE):
        cond = F.col("line").rlike(pattern)
        if category == "insecure_http":
            cond = cond & ~F.col("line").rlike(HTTP_EXEMPT_PATTERN)
        hits.append(F.when(cond, F.struct(F.lit(severity).alias("severity"), F.lit(category).alias("category"))))
    found = corpus_lines(docs, ("R",)).select("path", "line_no", "line", F.explode(F.array_compact(F.array(*hits))).alias("h"))
    found = found.select("path", "line_no", "h.severity", "h.category", text.trim_ws(F.col("line")).alias("detail"))

    marker = F.lit(False)
    for m in APP_MARKERS:
        marker = marker | (F.instr(F.col("text"), m) > 0)
    app_folders = docs.where(marker).select(top_folder(F.col("path")).alias("_folder")).distinct()
    for_apps = F.col("category") == PUBLIC_APP_RULE[1]
    in_apps = found.where(for_apps).withColumn("_folder", top_folder(F.col("path"))).join(app_folders, "_folder", "left_semi")
    return found.where(~for_apps).unionByName(in_apps.drop("_folder"))


def findings_summary(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """One row: R files scanned, findings, critical and high counts, pass flag.

    Files and findings are unioned and counted in one aggregate, so no join
    of single-row results is needed.
    """
    files = docs.where(_extension_is(F.col("path"), ("R",))).select(
        F.col("path").alias("_file"), F.lit(None).cast("string").alias("severity"), F.lit(False).alias("_finding")
    )
    hits = findings.select(F.lit(None).cast("string").alias("_file"), "severity", F.lit(True).alias("_finding"))
    agg = files.unionByName(hits).agg(
        F.count_distinct("_file").alias("files_scanned"),
        F.count_if("_finding").alias("findings_total"),
        F.count_if(F.col("severity") == "critical").alias("critical_count"),
        F.count_if(F.col("severity") == "high").alias("high_count"),
    )
    return agg.withColumn("passed", (F.col("critical_count") == 0) & (F.col("high_count") == 0))


def links_in_lines(lines: DataFrame) -> DataFrame:
    """Inline links ``[text](target)`` of each line, numbered from 1 within the line."""
    pairs = lines.select(
        "path", "line_no",
        F.arrays_zip(
            F.regexp_extract_all("line", F.lit(LINK_PATTERN), 1).alias("text"),
            F.regexp_extract_all("line", F.lit(LINK_PATTERN), 2).alias("target"),
        ).alias("_m"),
    )
    return pairs.select("path", "line_no", F.posexplode("_m").alias("_i", "m")).select(
        "path", "line_no", (F.col("_i") + 1).cast("int").alias("link_pos"),
        F.col("m.text").alias("text"), F.col("m.target").alias("target"),
    )


def anchors_in_lines(lines: DataFrame) -> DataFrame:
    """The non-empty slug of each heading line."""
    headings = lines.where(F.col("line").rlike(HEADING_PREFIX))
    slug = text.heading_slug(F.regexp_replace("line", HEADING_PREFIX, ""))
    return headings.select("path", "line_no", slug.alias("anchor")).where(F.col("anchor") != "")


def markdown_links(docs: DataFrame) -> DataFrame:
    return links_in_lines(corpus_lines(docs, ("md",)))


def heading_anchors(docs: DataFrame) -> DataFrame:
    return anchors_in_lines(corpus_lines(docs, ("md",)))


def normalise_path(path) -> F.Column:
    """Apply ``.`` and ``..`` segments; empty segments are dropped."""
    segments = F.split(path, "/")
    empty = F.array().cast("array<string>")

    def step(acc, seg):
        can_pop = (F.size(acc) > 0) & (F.element_at(acc, -1) != "..")
        return (
            F.when((seg == "") | (seg == "."), acc)
            .when((seg == "..") & can_pop, F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
            .when(seg == "..", F.concat(acc, F.array(F.lit(".."))))
            .otherwise(F.concat(acc, F.array(seg)))
        )

    return F.array_join(F.aggregate(segments, empty, step), "/")


def broken_links(docs: DataFrame) -> DataFrame:
    """Local Markdown links whose target file, or anchor in a Markdown target, is missing.

    The Markdown texts are split once: only the lines holding a link or a
    heading are kept and stored, and both the links and the anchors are read
    from them.  Each link is then checked in one pass: a left join with the
    known paths and, where a fragment must be found, with the anchors.
    """
    md = corpus_lines(docs, ("md",)).where(F.col("line").contains("](") | F.col("line").rlike(HEADING_PREFIX))
    marked = materialize(md)
    links = links_in_lines(marked).where(~F.col("target").rlike(EXTERNAL_TARGET))
    hash_pos = F.instr(F.col("target"), "#")
    file_part = F.when(hash_pos > 0, F.substring_index(F.col("target"), "#", 1)).otherwise(F.col("target"))
    fragment = F.when(hash_pos > 0, F.expr("substring(target, instr(target, '#') + 1)"))
    folder = F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1)
    resolved = F.when(file_part == "", F.col("path")).otherwise(
        normalise_path(F.concat_ws("/", folder, file_part))
    )
    links = links.select("path", "line_no", "link_pos", "target",
                         resolved.alias("resolved"), fragment.alias("fragment"))
    # Known paths: every file and every folder above one (the path column only).
    paths = docs.select("path")
    prefix_list = paths.select(F.split("path", "/").alias("_p")).select(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size("_p") - 1, F.lit(1))),
                    lambda n: F.array_join(F.slice("_p", 1, n), "/")).alias("_prefixes"),
        F.size("_p").alias("_n"),
    ).where(F.col("_n") > 1).select(F.explode("_prefixes").alias("known"))
    known = paths.select(F.col("path").alias("known")).unionByName(prefix_list).distinct()
    anchors = anchors_in_lines(marked).select(
        F.col("path").alias("_apath"), F.col("anchor").alias("_anchor")
    ).distinct()
    exists = links.join(known.withColumn("_exists", F.lit(True)), F.col("resolved") == F.col("known"), "left")
    needs_anchor = (
        F.col("_exists").isNotNull() & F.lower(F.col("resolved")).endswith(".md")
        & F.col("fragment").isNotNull() & (F.col("fragment") != "")
    )
    checked = exists.withColumn("_needs_anchor", needs_anchor).join(
        anchors.withColumn("_found", F.lit(True)),
        F.col("_needs_anchor") & (F.col("resolved") == F.col("_apath")) & (F.col("fragment") == F.col("_anchor")),
        "left",
    )
    issue = (
        F.when(F.col("_exists").isNull(), F.lit("missing target"))
        .when(F.col("_needs_anchor") & F.col("_found").isNull(), F.lit("missing anchor"))
    )
    return checked.select("path", "line_no", "link_pos", "target", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def function_docs(docs: DataFrame) -> DataFrame:
    """R function definitions with the ``#'`` comment block directly above them.

    Gaps and islands over each file's lines: a running count of non-comment
    lines numbers the comment runs; a definition takes the run that ends at
    its nearest non-blank line above, when that line is a comment.  The
    comment lines of a run and the definition that takes it share a key, so
    one aggregate per key pairs them; the texts are split once and no join
    is needed.
    """
    lines = corpus_lines(docs, ("R",))
    w = Window.partitionBy("path").orderBy("line_no")
    is_doc = F.col("line").rlike(DOC_LINE_PATTERN)
    is_blank = F.trim(F.regexp_replace("line", r"\s", " ")) == ""
    marked = lines.withColumn("_doc", is_doc).withColumn("_blank", is_blank).withColumn(
        "_run", F.sum(F.when(is_doc, 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    prev = F.last(F.when(~F.col("_blank"), F.struct(F.col("_doc").alias("doc"), F.col("_run").alias("run"))),
                  ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    is_def = F.col("line").rlike(DEFINITION_PATTERN)
    # Comment lines key on their run; a definition on the run above it, or on
    # its own negative line number when it has none (runs count from zero).
    key = F.when(F.col("_doc"), F.col("_run")).when(F.col("_prev.doc"), F.col("_prev.run")).otherwise(
        -F.col("line_no")
    )
    body = F.trim(F.regexp_replace("line", DOC_LINE_PATTERN, ""))
    relevant = marked.withColumn("_prev", prev).withColumn("_def", is_def).where(
        F.col("_doc") | F.col("_def")
    ).select(
        "path", "line_no", key.alias("_key"),
        F.when(F.col("_def"), F.struct(
            F.col("line_no").alias("line_no"),
            F.regexp_extract("line", DEFINITION_PATTERN, 1).alias("name"),
            F.regexp_replace(F.regexp_replace("line", r"^\s+|\s+$", ""), r"\{$", "").alias("sig"),
        )).alias("_d"),
        F.when(F.col("_doc"), body).alias("t"),
    )
    grouped = relevant.groupBy("path", "_key").agg(
        F.first("_d", ignorenulls=True).alias("d"),
        F.expr("min_by(t, line_no) FILTER (WHERE t <> '' AND NOT startswith(t, '@'))").alias("summary"),
        F.expr(r"""transform(array_sort(collect_list(named_struct('n', line_no,
                 'name', regexp_extract(t, '^@param\\s+(\\S+)\\s*(.*)$', 1),
                 'text', regexp_extract(t, '^@param\\s+(\\S+)\\s*(.*)$', 2)))
                 FILTER (WHERE t RLIKE '^@param\\s+')), x -> named_struct('name', x.name, 'text', x.text))""").alias("params"),
        F.expr(r"min_by(regexp_replace(t, '^@return\\s+', ''), line_no) FILTER (WHERE t RLIKE '^@return\\s+')").alias("returns"),
    )
    empty_params = F.array().cast("array<struct<name:string,text:string>>")
    return grouped.where(F.col("d").isNotNull()).select(
        "path", F.col("d.line_no").alias("line_no"), F.col("d.name").alias("name"),
        F.regexp_replace(F.col("d.sig"), r"\s+$", "").alias("signature"),
        F.coalesce(F.col("summary"), F.lit(NO_SUMMARY)).alias("summary"),
        F.coalesce(F.col("params"), empty_params).alias("params"),
        "returns",
    )
