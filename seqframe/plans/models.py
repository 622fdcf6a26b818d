"""Model jobs: pre-train the sequence encoder, embed and score sequences,
predict masked apps, fit the classification head and evaluate it.

The encoder's parameters are app-id embeddings learned from which apps are
neighbours in the training sequences; candidate checkpoints (after each
pass over the data) are compared on the masked-token loss of the
validation examples and the best one is kept. Classification heads are
MLlib logistic regressions fitted on the weighted training examples only.
All fitted artefacts are written below the job's output folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe import config
from seqframe.operators import encoder as enc
from seqframe.operators import metrics as M
from seqframe.plans.applists import encode_app_sequences, framed_inputs
from seqframe.plans.examples import build_cls_examples, build_mlm_examples
from seqframe.plans.preprocess import APP_TABLES, inputs_of, param_key, preprocessed
from seqframe.session import output_path
from seqframe.sources.sinks import complete_run, reuse_or_run, run_once, write_table

VECTOR_SIZE = 32
CANDIDATE_PASSES = (1, 2, 3)


def _restored_ids():
    """Original ids of a masked example: the label where one is set, else the input."""
    return F.zip_with("input_ids", "labels",
                      lambda x, y: F.when(y != config.IGNORE_LABEL, y).otherwise(x))


def _encoder_base(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, "pretrain_mlm_encoder",
                       param_key(data_dir=data_dir, vector_size=VECTOR_SIZE,
                                 passes=list(CANDIDATE_PASSES),
                                 inputs=inputs_of(spark, data_dir, APP_TABLES)))


def pretrain_mlm_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train candidate encoders, keep the one with the lowest validation masked loss.

    Returns one row per candidate: passes, validation loss, masked positions
    and whether it was kept; the kept embedding table is written as
    ``<output>/best``.
    """
    folder = reuse_or_run(spark, _encoder_base(spark, data_dir),
                          lambda out: _pretrain(spark, data_dir, out))
    return spark.read.parquet(folder + "/report")


def _pretrain(spark: SparkSession, data_dir: str, out: str) -> None:
    examples = build_mlm_examples(spark, data_dir)
    _, vocab = preprocessed(spark, data_dir)
    vocab_size = vocab.count()
    train = examples.where((F.col("split") == "train") & (F.col("epoch") == 1)) \
        .select(_restored_ids().alias("ids")).persist()
    valid = examples.where(F.col("split") == "valid")
    write_table(enc.id_counts(train, "ids").coalesce(1), out + "/id_counts")
    counts = spark.read.parquet(out + "/id_counts")
    results = []
    tables = enc.embeddings_by_pass(train, "ids", vocab_size, VECTOR_SIZE, passes=max(CANDIDATE_PASSES))
    for passes, table in enumerate(tables, start=1):
        if passes not in CANDIDATE_PASSES:
            continue
        path = f"{out}/candidate_{passes}"
        write_table(table.coalesce(1), path)
        emb_bc = spark.sparkContext.broadcast(
            enc.load_encoder(spark.read.parquet(path), counts, vocab_size, VECTOR_SIZE))
        preds = enc.masked_predictions(valid, emb_bc, ["apply_no", "collected_at"])
        row = preds.agg(F.avg("loss").alias("loss"), F.count(F.lit(1)).alias("n")).collect()[0]
        results.append((passes, row["loss"], row["n"], path))
    best = min(results, key=lambda r: (float("inf") if r[1] is None else r[1], r[0]))
    train.unpersist()
    write_table(spark.read.parquet(best[3]).coalesce(1), out + "/best")
    report = spark.createDataFrame(
        [(p, loss, n, p == best[0]) for p, loss, n, _ in results],
        "passes int, valid_loss double, masked_positions long, kept boolean")
    write_table(report.coalesce(1), out + "/report")


def _encoder(spark: SparkSession, data_dir: str):
    pretrain_mlm_encoder(spark, data_dir)
    _, vocab = preprocessed(spark, data_dir)
    folder = complete_run(spark, _encoder_base(spark, data_dir))
    return spark.sparkContext.broadcast(enc.load_encoder(
        spark.read.parquet(folder + "/best"), spark.read.parquet(folder + "/id_counts"), vocab.count(), VECTOR_SIZE))


def embed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One encoder vector per framed app sequence of the union.

    The vector is the mean of the sequence's pre-trained app-id embeddings.
    """
    framed = framed_inputs(encode_app_sequences(spark, data_dir))
    keys = ["apply_no", "collected_at"]
    return enc.embed(framed, _encoder(spark, data_dir), keys)


def predict_masked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted app id and loss at every masked position of the validation examples."""
    valid = build_mlm_examples(spark, data_dir).where(F.col("split") == "valid")
    keys = ["apply_no", "collected_at"]
    return enc.masked_predictions(valid, _encoder(spark, data_dir), keys)


def masked_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy and accuracy over the masked validation positions."""
    preds = predict_masked_tokens(spark, data_dir)
    return preds.agg(F.count(F.lit(1)).alias("positions"), F.avg("loss").alias("masked_log_loss"),
                     F.avg((F.col("pred_id") == F.col("label")).cast("double")).alias("accuracy"))


def _head_base(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, "fit_classifier_head", param_key(
        data_dir=data_dir, vector_size=VECTOR_SIZE,
        inputs=inputs_of(spark, data_dir, APP_TABLES + ("loan_outcome",))))


def _embedded_examples(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    ex = build_cls_examples(spark, data_dir).where(F.col("split") == split)
    keys = ["order_id", "apply_time", "split", "label", "weight"]
    vecs = enc.embed(ex, _encoder(spark, data_dir), keys)
    return vecs.withColumn("features", array_to_vector("embedding"))


def fit_classifier_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted logistic-regression head over frozen encoder vectors of train rows.

    Returns the fitted coefficients (one row per input dimension, then the
    intercept); the model is saved below the job's output folder.
    """
    def build(path: str) -> None:
        train = _embedded_examples(spark, data_dir, "train")
        lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                regParam=0.01, maxIter=50)
        model = lr.fit(train)
        model.write().save(path + "/model")
        coef = model.coefficients.toArray().tolist()
        rows = [(i, float(c)) for i, c in enumerate(coef)] + [(-1, float(model.intercept))]
        write_table(spark.createDataFrame(rows, "dim int, coefficient double").coalesce(1),
                    path + "/coefficients")

    folder = reuse_or_run(spark, _head_base(spark, data_dir), build)
    return spark.read.parquet(folder + "/coefficients")


def _head(spark: SparkSession, data_dir: str) -> LogisticRegressionModel:
    fit_classifier_head(spark, data_dir)
    return LogisticRegressionModel.load(complete_run(spark, _head_base(spark, data_dir)) + "/model")


def _positive_prob(df: DataFrame) -> DataFrame:
    return df.withColumn("prob", vector_to_array("probability").getItem(1).cast("double"))


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class probability of every framed app sequence of the union."""
    vecs = embed_sequences(spark, data_dir).withColumn("features", array_to_vector("embedding"))
    scored = _positive_prob(_head(spark, data_dir).transform(vecs))
    return scored.select("apply_no", "collected_at", "prob")


def evaluate_oot_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the OOT examples with encoder and head, save the scores, report AUC, KS
    and log loss."""
    oot = _embedded_examples(spark, data_dir, "oot")
    scored = _positive_prob(_head(spark, data_dir).transform(oot)).select(
        "order_id", "split", "prob", "label")
    folder = run_once(spark, output_path(spark, "evaluate_oot_model"),
                      lambda f: write_table(scored, f + "/scores"))
    saved = spark.read.parquet(folder + "/scores")
    p = F.least(F.greatest(F.col("prob"), F.lit(1e-12)), F.lit(1 - 1e-12))
    losses = saved.withColumn("loss", -F.when(F.col("label") == 1, F.log(p)).otherwise(F.log(1 - p)))
    loss = M.weighted_log_loss(losses, ["split"]).select("split", "log_loss")
    return M.auc_ks(saved, ["split"]).join(loss, "split").select(
        "split", "pairs", "positives", "auc", "ks", "log_loss")


def train_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on the set of known apps and the list length of each example.

    Fitted on the weighted train rows only; every OOT example gets a
    probability. The fitted pipeline is saved below the job's output folder.
    """
    ex = build_cls_examples(spark, data_dir)
    words = F.transform(F.filter("input_ids", lambda x: x >= config.FIRST_APP_ID),
                        lambda x: x.cast("string"))
    framed = F.size(F.filter("attention_mask", lambda m: m == 1))
    ex = ex.withColumns({
        "apps": words,
        "n_framed": F.log1p(framed.cast("double")),
        "n_unknown": F.log1p(F.size(F.filter("input_ids", lambda x: x == config.UNK_ID)).cast("double")),
    })
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="apps", outputCol="app_set", binary=True, minDF=1.0),
        VectorAssembler(inputCols=["app_set", "n_framed", "n_unknown"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=0.05, elasticNetParam=0.0, maxIter=50)])
    train = ex.where(F.col("split") == "train")
    model = pipeline.fit(train)
    folder = run_once(spark, output_path(spark, "train_risk_classifier"),
                      lambda f: model.write().save(f + "/model"))
    scored = _positive_prob(PipelineModel.load(folder + "/model").transform(
        ex.where(F.col("split") == "oot")))
    return scored.select("order_id", "label", "prob")
