"""Finding each file's licence, from its own text or from the nearest licence file above it, in built-ins only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.cluster import create_local_df
from corate.llm.frames import Keyed, materialize, text_or_empty
from corate.llm.joins import salted_join
from corate.llm.license_templates import (
    FAMILIES,
    QUALIFIERS,
    RIGHTS_RESERVED,
    TEMPLATES,
)

# The licence of a licence file or a notice that is no template's. It hides those further up like any other.
UNRECOGNISED = "NOASSERTION"
# What makes a file a licence file, and how many of its first paragraphs may hold its title.
TITLE_PARAGRAPHS = 2
LICENSE_FILE_PATTERN = r"(?i)(^|/)(licen[sc]e|copying|unlicense)([-_][^/.]*(\.\d+)?)?(\.(txt|md|rst|lesser))?$"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.7,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add the ``license`` of each file with a ``path`` and a ``text``, and where that comes from.

    Every sentence and paragraph, anywhere in a text, is compared with the ``templates`` by the cosine of TF-IDF
    vectors, with document frequencies from all files. A licence file quotes and names other licences, so it is judged
    only whole and by its title. A match from ``threshold`` up gives the template's licence if both name the same
    families, qualifiers and versions and agree in negation, and otherwise ``UNRECOGNISED``.

    The best match is the file's own licence. A file without one, such as a null or empty text, inherits from the
    licence file in the nearest directory at or above its own. Among several matches or licence files a grant beats a
    mere reservation of rights, then the higher similarity wins, then the first licence and path in alphabetical order.

    ``license_origin`` is 'own' or 'inherited', ``license_path`` the file that matched, and ``license_similarity`` its
    cosine. All four are null if nothing applies. A file with a null path neither inherits nor passes on, and rows
    with a repeated path are files of their own.
    """
    keyed = Keyed.of(files, id_column)
    texts = keyed.select(path=F.col("path").cast("string"), text=text_or_empty())
    texts = texts.withColumn(
        "is_license_file",
        F.coalesce(F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)),
    )

    # Findings are structs that sort best first.
    unrecognised = F.when(
        F.col("is_license_file"), _license_match_struct(F.lit(UNRECOGNISED), F.lit(0.0))
    )
    own = texts.drop("text").join(
        _find_best_matches(texts, templates, threshold), "row", "left"
    )
    own = own.withColumn("match", F.coalesce("match", unrecognised))
    located = F.when(F.col("match").isNotNull(), F.struct("match", "path"))
    own = materialize(
        own.select(
            "row",
            "is_license_file",
            _directory_parts("path").alias("directory"),
            located.alias("own"),
        )
    )

    finding = F.coalesce("own", "inherited")
    origin = F.when(F.col("own").isNotNull(), "own").when(
        F.col("inherited").isNotNull(), "inherited"
    )
    return keyed.attach(
        salted_join(
            own,
            materialize(_resolve_inherited_licenses(own)),
            ["directory"],
            ["row"],
            "left",
        ).select(
            "row",
            finding["match"]["license"].alias("license"),
            origin.alias("license_origin"),
            finding["path"].alias("license_path"),
            F.abs(finding["match"]["negated_similarity"]).alias("license_similarity"),
        )
    )


def _find_best_matches(
    texts: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """``row`` and its best ``match``. A header that many files share is scored once."""
    terms = texts.select(
        F.explode(F.array_distinct(_tokenize(F.col("text")))).alias("term")
    )
    frequencies = materialize(terms.groupBy("term").agg(F.count("*").alias("n_files")))
    n_files = texts.count()

    wordings = create_local_df(
        texts.sparkSession, templates, "license string, text string"
    ).distinct()
    wordings = wordings.withColumns(
        {
            "template": F.xxhash64("license", "text"),
            "marks": _extract_license_features(F.col("text")),
        }
    )
    # No larger than the templates themselves, so safe to broadcast.
    template_vectors = materialize(
        _tfidf_unit_vectors(wordings.coalesce(1), ["template"], frequencies, n_files)
    )

    headers = materialize(
        _extract_candidate_passages(
            texts, _select_prefilter_terms(template_vectors, threshold)
        ).withColumn("header", F.md5("text"))
    )
    header_vectors = _tfidf_unit_vectors(
        headers.select("header", "text").distinct(), ["header"], frequencies, n_files
    )
    products = header_vectors.join(
        F.broadcast(template_vectors.withColumnRenamed("weight", "wanted")), "term"
    )
    cosine = F.round(F.sum(F.col("weight") * F.col("wanted")), 6).alias("similarity")
    near = (
        products.groupBy("header", "template")
        .agg(cosine)
        .filter(F.col("similarity") >= threshold)
    )
    near = near.join(F.broadcast(wordings), "template").groupBy("header")
    near = materialize(
        near.agg(
            F.collect_list(F.struct("license", "marks", "similarity")).alias("near")
        )
    )

    marked = salted_join(headers, near, ["header"], ["row"]).withColumn(
        "own_marks", _extract_license_features(F.col("text"))
    )
    spdx_id = F.when(F.col("marks") == F.col("own_marks"), F.col("license")).otherwise(
        UNRECOGNISED
    )
    matches = marked.select("row", "own_marks", F.inline("near")).groupBy("row")
    return matches.agg(
        F.min(_license_match_struct(spdx_id, F.col("similarity"))).alias("match")
    )


def _select_prefilter_terms(template_vectors: DataFrame, threshold: float) -> list[str]:
    """Terms of which every match has one: each template's rarest, until the others alone can't reach the threshold."""
    commonest_first = Window.partitionBy("template").orderBy(
        F.desc_nulls_last("n_files"), "term"
    )
    reach = F.round(F.sqrt(F.sum(F.col("weight") ** 2).over(commonest_first)), 6)
    cues = template_vectors.withColumn("reach", reach).filter(
        F.col("reach") >= threshold
    )
    return cues.agg(F.collect_set("term")).first()[0]


def _extract_candidate_passages(texts: DataFrame, cues: list[str]) -> DataFrame:
    """``row`` and the ``text`` of each part that is compared and has a cue."""
    blank_line = r"\n[^\p{L}\p{N}\n]*\n"
    cues = F.split(F.lit(" ".join(cues)), " ")
    # A line that goes on in lower case continues the one before.
    sentences = F.split("text", r"\n(?![^\p{L}\p{N}\n]*\p{Ll})|[.!?]\s+")
    whole = F.regexp_replace("text", r"(?im)^[^\w\n]*copyright\s+(\(c\)|©|\d).*$", "")
    opening = F.slice(
        F.filter(F.split(whole, blank_line), lambda part: part.rlike(r"\p{L}")),
        1,
        TITLE_PARAGRAPHS,
    )
    titles = F.filter(opening, lambda part: _contains_pattern(part, "|".join(FAMILIES)))
    parts = F.when(F.col("is_license_file"), F.array_append(titles, whole))
    parts = parts.otherwise(F.concat(F.split("text", blank_line), sentences))
    has_cue = F.arrays_overlap(_tokenize(F.col("text")), cues)
    return (
        texts.filter(has_cue)
        .select("row", F.explode_outer(F.array_distinct(parts)).alias("text"))
        .filter(has_cue)
    )


def _extract_license_features(text: Column) -> Column:
    """Which of the families and qualifiers a wording has, and its version numbers without a trailing ``.0``."""
    version = (
        r"(?<![\d.])\d(\.[1-9]\b|(?=\.0\b)|(?= clause))|(?<=version |\bv |v)\d\b(?!\.)"
    )
    versions = F.array_sort(
        F.array_distinct(F.regexp_extract_all(_normalise_text(text), F.lit(version), 0))
    )
    return F.concat_ws(
        " ",
        *(
            _contains_pattern(text, pattern).cast("int")
            for pattern in FAMILIES + QUALIFIERS
        ),
        versions,
    )


def _contains_pattern(text: Column, pattern: str) -> Column:
    return _normalise_text(text).rlike(rf"\b({pattern})\b")


def _normalise_text(text: Column) -> Column:
    """Lower-cased words and decimal numbers between single spaces."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(text), r"(?<!\d)\.|\.(?!\d)", " "),
        r"[^\p{L}\p{N}.]+",
        " ",
    )


def _tfidf_unit_vectors(
    texts: DataFrame, keys: list[str], frequencies: DataFrame, n_files: int
) -> DataFrame:
    """The ``keys``, ``term`` and ``weight`` of each text's TF-IDF vector of length 1."""
    counts = (
        texts.select(*keys, F.explode(_tokenize(F.col("text"))).alias("term"))
        .groupBy(*keys, "term")
        .count()
    )
    rarity = 1 + F.log((1 + n_files) / (1 + F.coalesce("n_files", F.lit(0))))
    # Both sides come straight from a shuffle, so adaptive execution can split a hot term.
    weighed = counts.filter(F.col("term") != "").join(frequencies, "term", "left")
    weighed = weighed.select(
        *keys, "term", "n_files", ((1 + F.log("count")) * rarity).alias("weight")
    )
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(*keys)))
    return weighed.withColumn("weight", F.col("weight") / length)


def _resolve_inherited_licenses(own: DataFrame) -> DataFrame:
    """Per ``directory``, the finding ``inherited`` from the nearest directory that has a licence file."""
    licensed = own.filter("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    licensed = materialize(licensed.agg(F.min("own").alias("inherited")))
    depths = F.explode(F.sequence(F.lit(0), F.size("directory"))).alias("depth")
    ancestors = own.select("directory").dropna().distinct().select("directory", depths)
    ancestors = ancestors.withColumn(
        "ancestor", F.slice("directory", 1, F.col("depth"))
    )
    nearest = F.max_by("inherited", "depth").alias("inherited")
    return (
        salted_join(ancestors, licensed, ["ancestor"], ["directory"])
        .groupBy("directory")
        .agg(nearest)
    )


def _license_match_struct(spdx_id: Column, similarity: Column) -> Column:
    tier = (
        F.when(spdx_id == UNRECOGNISED, 2)
        .when(spdx_id == RIGHTS_RESERVED, 1)
        .otherwise(0)
    )
    return F.struct(
        tier.alias("tier"),
        (-similarity).alias("negated_similarity"),
        spdx_id.alias("license"),
    )


def _tokenize(text: Column) -> Column:
    return F.split(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"[^\p{L}\p{N}]+"
    )


def _directory_parts(path: str) -> Column:
    """The names of the folders that lead to a file; none for a file at the top."""
    names = F.split(path, "/")
    return F.filter(
        F.slice(names, 1, F.size(names) - 1), lambda name: ~name.isin("", ".")
    )
