"""The operators applied to a corpus folder, each over all of its rows.

Every job takes the session and the folder with ``documents``, ``pages``,
``labels`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm import (
    clusters,
    embeddings,
    merkle,
    mixing,
    packing,
    pii,
    quality,
    secrets,
    simhash,
    spans,
    toxicity,
    urls,
    whitening,
)
from roadwatch.llm.bpe import Bpe
from roadwatch.llm.vectors import finite, fixed_point
from roadwatch.operators.ordering import in_ranges

#: Labelled documents that a classifier is trained on at most.
TRAINING_ROWS = 5000
#: Hosts and sections of them that are always or never taken.
SITE_RULES = (
    urls.Rule("net/", allow=False),
    urls.Rule("example.net/en/", allow=True),
    urls.Rule("example.com/de/", allow=False),
    urls.Rule("org/fr/", allow=True),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, in hex."""
    return F.sha2(text.cast("binary"), 256)


def tokenizer_path(path: str | None = None) -> str:
    """The tokenizer file: as given, or the 50k byte-level one in the folder
    that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def training_sample(spark: SparkSession, documents: DataFrame, data_dir: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """Labelled documents: ``text``, ``quality`` and ``toxic``.  At most
    ``rows``, chosen by a hash of their ids, so the choice is fixed and even."""
    labels = read(spark, data_dir, "labels").orderBy(F.xxhash64("doc_id"), "quality", "toxic").limit(rows)
    chosen = F.broadcast(labels.select(F.col("doc_id").alias("labelled"), "quality", "toxic"))
    return documents.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled")).select("text", "quality", "toxic")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    documents = read(spark, data_dir, "documents")
    models = secrets.train(secrets.labelled_samples(spark, secrets.common_words(documents)))
    found = documents.select("doc_id", secrets.secret_spans(models, F.col("text")).alias("found"))
    exact = spans.from_patterns(F.col("found"))
    return found.select(
        "doc_id",
        *(spans.count_of(exact, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        digest(spans.written(exact)).alias("base_sha256"),
        spans.written(F.col("found")).alias("spans"),
    )


def encode_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again; digests show both."""
    bpe = Bpe(spark, tokenizer_path(tokenizer))
    encoded = read(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )


def following_ids(ids: DataFrame, name: str) -> DataFrame:
    """Each id and the next higher one (``following``); the highest is
    followed by the lowest."""
    ranged = in_ranges(ids.select(name).distinct(), name)
    by_range = Window.orderBy("range_id")
    first = ranged.groupBy("range_id").agg(F.min(name).alias("first"))
    lowest = F.min("first").over(Window.partitionBy())
    after = first.select(F.col("range_id").alias("range"), F.coalesce(F.lead("first").over(by_range), lowest).alias("after"))
    inside = F.lead(name).over(Window.partitionBy("range_id").orderBy(name))
    return (
        ranged.withColumn("inside", inside)
        .join(after, F.col("range_id") == F.col("range"))
        .select(name, F.coalesce("inside", "after").alias("following"))
    )


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints every document and an edited form of it, whose second half
    is replaced by the beginning of the next document, and says how much of
    the fingerprint stays.  An id that several rows share gives a row for
    each of them and each row of the next id."""

    def documents() -> DataFrame:
        return read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    half = F.floor(F.col("n_chars") / 2).cast("int")
    own = (
        documents()
        .join(following_ids(documents(), "doc_id"), "doc_id")
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(
            F.col("doc_id").alias("document"),
            "following",
            "n_chars",
            F.left("text", F.col("n_chars").cast("int") - half).alias("kept"),
            merkle.tree(F.col("text")).alias("own"),
        )
    )
    # The texts are dealt out by id for both joins, in the same form, so that Spark does it once.
    both = own.join(documents(), F.col("following") == F.col("doc_id")).select(
        "document",
        "n_chars",
        "own",
        merkle.tree(F.col("text")).alias("next"),
        F.concat("kept", F.left("text", half)).alias("edited_text"),
    )
    edited = both.withColumn("edited", merkle.tree(F.col("edited_text")))
    return edited.select(
        F.col("document").alias("doc_id"),
        "n_chars",
        digest(F.col("edited_text")).alias("edited_sha256"),
        F.col("own.root").alias("fingerprint"),
        F.col("edited.root").alias("edited_fingerprint"),
        merkle.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        merkle.likeness(F.col("own"), F.col("next")).alias("near_next"),
        F.size(merkle.changed_sections(F.col("edited"), F.col("own"))).alias("changed_sections"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page by its URL."""
    url = F.col("url")
    parts = read(spark, data_dir, "pages").select("page_id", "url", urls.host(url).alias("host"), urls.path(url).alias("path"))
    judged = parts.select(
        "*",
        urls.fitting_rule(SITE_RULES, F.col("host"), F.col("path")).alias("rule"),
        urls.weight(url).alias("weight"),
    )
    return judged.select("page_id", "host", "path", "rule", urls.verdict(SITE_RULES, F.col("rule"), F.col("weight")).alias("verdict"), "weight")


def judge_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each toxicity category for every document, and
    whether it is toxic."""
    documents = read(spark, data_dir, "documents")
    marked = toxicity.with_categories(training_sample(spark, documents, data_dir))
    chain = toxicity.train(marked, [*toxicity.CATEGORY_TERMS, "toxic"])
    judged = documents.select("doc_id", toxicity.probabilities(chain, F.col("text")).alias("p"))
    return judged.select(
        "doc_id",
        (F.col("p.toxic") >= 0.5).alias("toxic"),
        *(F.col(f"p.{name}").alias(f"p_{name}") for name in chain.categories),
    )


def quality_model(spark: SparkSession, documents: DataFrame, data_dir: str) -> quality.OrdinalModel:
    """Trained on three grades: poor text (0), sound but toxic (1), good (2)."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return quality.train(training_sample(spark, documents, data_dir).withColumn("grade", grade))


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected grade of every document, the chance that it is not poor,
    and whether it is kept for that."""
    documents = read(spark, data_dir, "documents")
    rated = documents.select("doc_id", quality.rate(quality_model(spark, documents, data_dir), F.col("text")).alias("r"))
    return rated.select(
        "doc_id", "r.expected_grade", F.col("r.tails")[0].alias("p_sound"), (F.col("r.tails")[0] >= 0.5).alias("kept")
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    field = pii.train(pii.labelled_samples(spark))
    found = read(spark, data_dir, "documents").select("doc_id", pii.personal_spans(field, F.col("text")).alias("found"))
    exact = spans.from_patterns(F.col("found"))
    return found.select(
        "doc_id",
        *(spans.count_of(exact, kind).alias(f"n_{kind}") for kind in pii.KINDS),
        digest(spans.written(exact)).alias("base_sha256"),
        spans.written(F.col("found")).alias("spans"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    copies = mixing.copies(read(spark, data_dir, "documents"))
    return copies.select(
        F.col("document").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    found = embeddings.groups(read(spark, data_dir, "embeddings"))
    return found.select(F.col("vector_id").alias("vec_id"), "n_links", "component_id", (F.col("vector_id") == F.col("component_id")).alias("kept"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = simhash.groups(read(spark, data_dir, "documents"))
    return found.select(
        F.col("document").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id")
    )


def cluster_embeddings(spark: SparkSession, data_dir: str, width: int = 64) -> DataFrame:
    """The cluster of every embedding of ``width`` finite components, how far
    it is from its centroid, and how far all of a cluster and of the table are."""
    sound = read(spark, data_dir, "embeddings").where(finite(F.col("embedding")) & (F.size("embedding") == width))
    found = clusters.cluster(sound.select("vec_id", fixed_point(F.col("embedding"), 256).alias("steps")), "vec_id", "steps")
    inertia = {row.cluster: row.inertia for row in found.members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row per centroid.
    about = spark.createDataFrame(
        [(n, inertia.get(n, 0), sum(inertia.values()), ",".join(map(str, c))) for n, c in enumerate(found.centroids)],
        "number int, cluster_inertia bigint, inertia bigint, components string",
    )
    return found.members.join(F.broadcast(about), F.col("cluster") == F.col("number")).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest(F.col("components")).alias("centroid_sha256")
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coordinates of every finite embedding along the principal
    components, each with variance one.  Embeddings of a length other than the
    most frequent one (of equally frequent ones the longest) are left out."""
    sound = read(spark, data_dir, "embeddings").where(finite(F.col("embedding")) & (F.size("embedding") > 0))
    width = sound.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    alike = sound.where(F.size("embedding") == (width.width if width else 0))
    steps = alike.select("vec_id", fixed_point(F.col("embedding"), 64, 1_000_000).alias("steps"))
    rows, found, error = whitening.whiten(steps, "vec_id", "steps")
    explained = [float(v / found.total_variance) for v in found.variances] if found else []
    return rows.select("id", "deviation", F.posexplode("whitened").alias("number", "whitened")).select(
        F.col("id").alias("vec_id"),
        (F.col("number") + 1).alias("component"),
        F.lit(found.centre.count if found else 0).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("number")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The pieces of every document in training sequences of 2048 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(spark, read(spark, data_dir, "documents"), path).select(
        F.col("document").alias("doc_id"),
        "start",
        F.size("ids").cast("bigint").alias("length"),
        F.col("checksum").alias("ids_crc32"),
        F.col("document_tokens").alias("doc_tokens"),
        F.col("sequence").alias("sequence_id"),
        "offset",
    )
