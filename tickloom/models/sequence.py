"""Batch trainer that predicts each symbol's next close from sequences of daily features.

Spark handles feature engineering, the chronological split, scaler fitting, sequence building and forecasting. NumPy
only computes the cross-products of each task's sequences and runs gradient descent on one small matrix per symbol.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.defaults import MIN_TRAINING_ROWS, SEQUENCE_LENGTH
from tickloom.functions.numeric import clamp, percent_change
from tickloom.jobs.logs import log_runs
from tickloom.models.descent import GradientDescent, predict_linear, products_by_part
from tickloom.models.store import ModelStore
from tickloom.operators.bars import COMBINED_BAR_ORDER
from tickloom.operators.evaluation import evaluate_train_test
from tickloom.operators.features import MODEL_FEATURES, build_bar_samples
from tickloom.operators.joins import lookup_join
from tickloom.operators.latest import get_last_n_per_key
from tickloom.operators.measures import RecentValues
from tickloom.operators.scaling import fit_scalers, clipped_z_score
from tickloom.operators.sequences import position_in_split, with_sequence_inputs
from tickloom.operators.series import Series
from tickloom.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    train_split_size,
    split_by_time,
)
from tickloom.schemas import BAR_ORDER
from tickloom.session import materialize
from tickloom.sources.table import Batch, Table, WideTable

MODEL_TYPE = "sequence"

# Selects the eligible sequences and assigns each to a split in the ``part`` column.
_SplitFn = Callable[[Series], Series]


class SequenceTrainer(ModelStore):
    """Trains and updates one linear model per symbol, and stores the latest run's ``forecasts``.

    The target is the percent change from the sequence's last close, so the model generalises to prices outside its
    training range. Z-scores are clipped to ``score_limit`` and the target to ``move_limit_pct`` so that a zero price
    or a spike cannot dominate. A series of up to ``short_samples`` rows runs in a single task, while a longer one is
    distributed across tasks; both paths produce the same models and forecasts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        descent: GradientDescent = GradientDescent(),
        length: int = SEQUENCE_LENGTH,
        score_limit: float = 5.0,
        move_limit_pct: float = 10.0,
        short_samples: int = 2_048,
    ):
        super().__init__(spark, f"{folder}/{MODEL_TYPE}_of_{length}")
        self.descent = descent
        self.length = length
        self.score_limit = score_limit
        self.move_limit_pct = move_limit_pct
        self.short_samples = short_samples
        self.models = WideTable(spark, self.models.path)
        self.forecasts = Table(spark, f"{self.folder}/forecasts")

    def train(self, bars: DataFrame, force: bool = False) -> DataFrame:
        """Train symbols without a saved model (all symbols with ``force``) and return one forecast per sequence.

        The last 20% of each symbol's samples is held out for testing and affects neither its scaler nor its weights.
        """
        position = col("position")
        length = col("length")
        is_test = col("part") == TEST
        samples = _materialize_splits(
            build_bar_samples(self.to_train(bars, force)).where(
                col("bars") >= MIN_TRAINING_ROWS
            )
        )
        scalers = materialize(fit_scalers(samples.rows.where(~is_test), MODEL_FEATURES))
        is_train = position - self.length <= train_split_size(
            train_split_size(length) - self.length
        )
        split_label = when(is_test, TEST).when(is_train, TRAIN).otherwise(VALIDATION)

        def assign_splits(sequences: Series) -> Series:
            return sequences.where(position_in_split() > self.length).assign(
                part=split_label
            )

        self._learn(bars, samples, assign_splits, scalers)
        return self.forecasts.read().select(
            "bar_id", "symbol", "part", "actual_price", "predicted_price"
        )

    def update(self, bars: DataFrame, batch: Batch | None = None) -> None:
        """Train incrementally on sequences ending in an ``is_waiting`` bar; the other combined ``bars`` are lookback.

        Saved models warm-start from their weights and scaler, and retain earlier examples as cross-products. Other
        symbols get a new model. New sequences are split chronologically, and a trial fit without the holdout produces
        the ``forecasts`` and the log entry. The final fit then includes the holdout.
        """
        samples = _materialize_splits(
            build_bar_samples(bars, COMBINED_BAR_ORDER), "is_waiting"
        )
        saved = self.models.read()
        new_symbol_samples = lookup_join(
            samples.rows.where(col("part") != TEST),
            saved.select("symbol"),
            how="left_anti",
        )
        existing_models = saved.join(
            samples.rows.select("symbol").distinct(), "symbol", "left_semi"
        )
        scalers = materialize(
            existing_models.select("symbol", "scaler").unionByName(
                fit_scalers(new_symbol_samples, MODEL_FEATURES)
            )
        )

        def assign_splits(sequences: Series) -> Series:
            pending = sequences.where(
                col("is_waiting") & (col("position") > self.length)
            )
            return split_by_time(pending, validation=True)

        self._learn(
            bars,
            samples,
            assign_splits,
            scalers,
            existing_models.select("symbol", "weights", "products"),
            batch,
        )

    def forecast_next(self, bars: DataFrame) -> DataFrame:
        """Forecast the next close from the latest complete bars of each symbol that has a saved model."""
        models = self.models.read()
        recent_samples = get_last_n_per_key(
            build_bar_samples(bars).rows, self.length, BAR_ORDER
        )
        timestep = struct(
            "recency", "current_price", array(*self._scores()).alias("scores")
        )
        sequences = (
            lookup_join(recent_samples, models.select("symbol", "scaler"), how="inner")
            .groupBy("symbol")
            .agg(
                F.max("ts").alias("last_ts"),
                sort_array(collect_list(timestep)).alias("steps"),
            )
            .where(size("steps") == self.length)
            .withColumn("last_price", _last_valid_close(col("steps.current_price")))
            .withColumn("inputs", flatten(reverse("steps.scores")))
        )
        with_weights = lookup_join(sequences, models.select("symbol", "weights"))
        return with_weights.select(
            "symbol", "last_ts", "last_price", _predicted_price()
        )

    def _scores(self) -> list[Column]:
        return [
            clipped_z_score(name, self.score_limit).cast("float")
            for name in MODEL_FEATURES
        ]

    def _sequences(self, samples: Series) -> Series:
        """Add each sample's standardised lookback ``inputs``, their ``last_price`` and the target ``move`` from it."""
        samples = with_sequence_inputs(
            samples,
            self.length,
            self._scores(),
            closes=RecentValues("current_price", self.length + 1),
        )
        samples = samples.assign(
            last_price=_last_valid_close(F.slice("closes", 2, self.length)),
            inputs=flatten("inputs"),
        )
        move = clamp(
            percent_change("current_price", "last_price"),
            -self.move_limit_pct,
            self.move_limit_pct,
        )
        return samples.assign(
            move=coalesce(move, lit(0.0)), actual_price=col("current_price")
        )

    def _fit(
        self,
        samples: Series,
        split_fn: _SplitFn,
        scalers: DataFrame,
        saved: DataFrame | None,
    ) -> DataFrame:
        """Fit one model per symbol, write the trial fit's forecasts and return the fit results.

        A short series' cross-products are several times larger than its samples, so only the samples are shuffled and
        one task scales them, builds the sequences and fits. A long series is aggregated across many tasks.
        """
        num_inputs = self.length * len(MODEL_FEATURES)
        is_update = saved is not None
        null_state = dict.fromkeys(
            ("weights", "products"), lit(None).cast("array<double>")
        )
        initial_state = (
            scalers.join(saved, "symbol", "left")
            if is_update
            else scalers.withColumns(null_state)
        )
        columns = [
            *samples.segment_key,
            *samples.order,
            "length",
            "part",
            "last_price",
            "actual_price",
        ]

        is_short = col("length") <= self.short_samples
        repartitioned = (
            samples.rows.where(is_short).repartition("symbol").join(scalers, "symbol")
        )
        unsegmented = Series(
            repartitioned,
            samples.key,
            samples.order,
            cuts=None,
            shuffle_key=samples.key,
            is_shuffled=True,
        )
        short_sequences = split_fn(self._sequences(unsegmented)).rows
        fitted = self.descent.fit(
            short_sequences.select("symbol", "part", "inputs", "move"),
            initial_state,
            num_inputs,
            is_update,
        )
        long_series = samples.where(~is_short)
        if has_long_series := not long_series.rows.isEmpty():
            long_series = split_fn(
                self._sequences(
                    long_series.transform(
                        lambda df: lookup_join(df, scalers, how="inner")
                    )
                )
            )
            long_series = long_series.transform(
                lambda df: materialize(df.select(*columns, "inputs", "move"))
            )
            initial_state = initial_state.join(
                long_series.rows.select("symbol").distinct(), "symbol", "left_semi"
            )
            fitted = fitted.union(
                self.descent.fit(
                    products_by_part(long_series.rows, num_inputs),
                    initial_state,
                    num_inputs,
                    is_update,
                )
            )
        fitted = materialize(fitted)

        trial_weights = fitted.select("symbol", col("trial_weights").alias("weights"))
        forecast_inputs = short_sequences.select(*columns, "inputs").join(
            trial_weights, "symbol", "left"
        )
        if has_long_series:
            forecast_inputs = forecast_inputs.unionByName(
                lookup_join(long_series.rows.drop("move"), trial_weights)
            )
        self.forecasts.replace(forecast_inputs.select(*columns, _predicted_price()))
        return fitted

    def _learn(
        self,
        bars: DataFrame,
        samples: Series,
        split_fn: _SplitFn,
        scalers: DataFrame,
        saved: DataFrame | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Fit, forecast and log the run. Models are saved last so that an interrupted run is redone.

        Updates pass the ``saved`` weights and cross-products to warm-start from, and also train on the holdout.
        """
        fitted = self._fit(samples, split_fn, scalers, saved)
        models = fitted.where("epochs IS NOT NULL")
        forecasts = self.forecasts.read()
        runs = (
            evaluate_train_test(samples.transform(lambda _: forecasts))
            .drop("samples")
            .join(
                forecasts.groupBy("symbol").agg(F.max("length").alias("samples")),
                "symbol",
            )
            .join(models.select("symbol", "epochs"), "symbol")
            .withColumn("sequence_length", lit(self.length))
        )
        log_runs(self.log, runs, MODEL_TYPE, MODEL_FEATURES, batch)
        self.models.upsert(models.drop("trial_weights"), batch)
        self.report(bars, failed=fitted.where("epochs IS NULL"))


def _materialize_splits(samples: Series, *keep: str) -> Series:
    """Number the samples, assign the test split and materialize the result for reuse across passes."""
    columns = [
        *samples.segment_key,
        *samples.order,
        *MODEL_FEATURES,
        "current_price",
        "position",
        "length",
        "part",
    ]
    return split_by_time(samples).transform(
        lambda df: materialize(df.select(*columns, *keep))
    )


def _predicted_price() -> Column:
    return (col("last_price") * (1 + predict_linear("inputs", "weights") / 100)).alias(
        "predicted_price"
    )


def _last_valid_close(closes: Column) -> Column:
    """Return the latest positive close in a newest-first array, falling back to the latest close."""
    return coalesce(get(F.filter(closes, lambda close: close > 0), 0), get(closes, 0))
