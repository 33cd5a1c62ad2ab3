"""Queries that run the training-data operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.llm.embedding_dedup import group_duplicate_vectors
from tallyweir.llm.jaccard_join import duplicate_groups
from tallyweir.llm.language import identify_languages, learn_profiles
from tallyweir.llm.license_templates import FAMILY_NAMES
from tallyweir.llm.licenses import scan_licenses
from tallyweir.llm.mixing import plan_mix
from tallyweir.llm.neighbours import nearest_neighbours
from tallyweir.llm.packing import tokenize_and_split, pack_pieces, tokenizer_file
from tallyweir.llm.pii import BASE_KINDS, find_personal_data
from tallyweir.llm.toxicity import fit_toxicity, score_toxicity
from tallyweir.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row belongs to ``fold``, using the CRC-32 of its ``doc_id`` string modulo ``num_folds``."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents is held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    profiles = learn_profiles(docs.filter(~F.col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic. One third of the labels is held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "matches"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 80% on five-word shingles."""
    return duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's matches and duplicate group within its label, at a cosine similarity of at least 0.93."""
    return group_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions where it mentions one of the four base families."""
    families = F.create_map(
        *(F.lit(item) for entry in FAMILY_NAMES.items() for item in entry)
    )
    mentions = F.filter("places", lambda match: match["phrase"].isin(*FAMILY_NAMES))
    base_labels = F.sort_array(
        F.array_distinct(F.transform(mentions, lambda match: families[match["phrase"]]))
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("bigint").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, cycling source weights 5, 2, 1."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in 2,048-token sequences. Only a CRC-32 of its token ids is shuffled."""
    pieces = tokenize_and_split(docs, tokenizer_file(TOKENIZER), END_OF_DOCUMENT)
    hashed_pieces = pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return pack_pieces(hashed_pieces).drop("repeat")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, returning one row per piece."""
    return packing_layout(read_corpus_table(spark, data_dir, "documents"))
