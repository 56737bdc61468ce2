"""Extract feature vectors from audio."""

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speakerlake.batches import map_batches
from speakerlake.functions import wav
from speakerlake.functions.mel import mel_band_edges, mel_features
from speakerlake.functions.spectrum import N_BANDS, WINDOWS_PER_SECOND, band_features
from speakerlake.functions.vectors import from_matrix
from speakerlake.sources.retries import RetryPolicy, StorageError

# Maps `pcm` values that share a sample rate and channel count to one feature vector each.
Encoder = Callable[[pa.Array, int, int], np.ndarray]

_ENCODER_CACHE_SIZE = 8
_AUDIO_COLUMNS = ["pcm", "sample_rate", "channels"]
_WINDOW_BYTES_EXPR = (
    f"(sample_rate div {WINDOWS_PER_SECOND} * channels * {wav.SAMPLE_BYTES})"
)
_HAS_WINDOW_EXPR = f"({_WINDOW_BYTES_EXPR} > 0 AND length(pcm) >= {_WINDOW_BYTES_EXPR})"


@dataclass(frozen=True)
class FeatureSpec:
    """Base feature spec: the mean levels of `n_bands` bands, then their standard deviations."""

    kind: ClassVar[str]

    @property
    def size(self) -> int:
        return 2 * self.n_bands

    def settings(self) -> dict[str, Any]:
        """Return the settings saved with a model, in the format `parse_feature_spec` accepts."""
        return {"kind": self.kind, **asdict(self)}

    def encoder(self) -> Encoder:
        raise NotImplementedError


@dataclass(frozen=True)
class LinearBands(FeatureSpec):
    """The 12 bands from 10 to 240 Hz used by linear models; see `functions.spectrum`."""

    kind = "bands"
    n_bands = N_BANDS

    def encoder(self) -> Encoder:
        return band_features


@dataclass(frozen=True)
class MelBands(FeatureSpec):
    """Mel bands from 0 Hz to `top_hz`, for real speech at any sample rate; see `functions.mel`."""

    kind = "mel"
    n_bands: int = 80
    top_hz: float = 8000.0

    def __post_init__(self) -> None:
        if self.n_bands < 1 or self.top_hz <= 0:
            raise ValueError(
                f"Mel features need a band and a positive top, unlike {self}."
            )

    def encoder(self) -> Encoder:
        return partial(mel_features, n_bands=self.n_bands, top_hz=self.top_hz)

    def n_heard(self, sample_rate: str) -> Column:
        """Count the bands that start below the Nyquist frequency. The others are always zero."""
        lower_edges = F.lit(mel_band_edges(self.n_bands, self.top_hz)[:-2].tolist())
        return F.size(
            F.filter(lower_edges, lambda edge_hz: edge_hz < F.col(sample_rate) / 2)
        )


def parse_feature_spec(settings: Mapping[str, Any] | None) -> FeatureSpec:
    """Parse a model's saved feature settings, defaulting to `LinearBands` if there are none."""
    if settings is None:
        return LinearBands()
    try:
        kwargs = dict(settings)
        spec_classes = {spec_cls.kind: spec_cls for spec_cls in (LinearBands, MelBands)}
        return spec_classes[kwargs.pop("kind")](**kwargs)
    except (KeyError, TypeError) as error:
        raise ValueError(f"Unknown features: {settings}.") from error


def decode_examples(examples: DataFrame) -> DataFrame:
    """Decode `audio` into `pcm`, `sample_rate` and `channels`; `problem` flags unusable rows."""
    decoded_df = (
        examples.drop(*_AUDIO_COLUMNS).select("*", wav.decode("audio")).drop("audio")
    )
    problem = F.expr(f"coalesce(problem, if({_HAS_WINDOW_EXPR}, NULL, 'too_short'))")
    return decoded_df.withColumn("problem", problem)


def extract_features(
    examples: DataFrame, features: FeatureSpec = LinearBands()
) -> DataFrame:
    """Extract `features` from each example's `audio`, recording any error in `problem`."""
    features_df = with_features(decode_examples(examples), features)
    return features_df.withColumn("problem", F.coalesce("problem", "failure")).drop(
        "failure"
    )


def with_features(
    slices: DataFrame, features: FeatureSpec = LinearBands()
) -> DataFrame:
    """Compute `features` for each audio slice. Slices shorter than 100 ms get null."""
    return encode_audio(_nullify_short_pcm(slices), features.encoder)


def with_per_row_features(slices: DataFrame, settings: Column) -> DataFrame:
    """Like `with_features`, but read each row's feature spec from the JSON column `settings`."""

    def load(settings_json: str) -> Encoder:
        return parse_feature_spec(json.loads(settings_json)).encoder()

    with_settings_df = _nullify_short_pcm(slices).withColumn("_settings", settings)
    return encode_audio(with_settings_df, load, "_settings").drop("_settings")


def encode_audio(
    slices: DataFrame, load: Callable[..., Encoder], *by: str
) -> DataFrame:
    """Encode audio slices as `features`, using the encoder `load` returns for the `by` columns.

    Features are null if a row has no samples or a null `by` column. If loading or running the
    encoder raises, the message is stored in `failure` for the affected rows only. I/O errors are
    not row-level failures: they are retried, and fail the task if they persist.
    """
    drop_cols = ["pcm", "channels"]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_encoder = cache_encoder_loader(load)
        for batch in batches:
            features, failures = encode_batch(batch, get_encoder, by)
            passthrough = batch.drop_columns(drop_cols)
            yield passthrough.append_column("features", features).append_column(
                "failure", failures
            )

    passthrough_fields = [
        field for field in slices.schema if field.name not in drop_cols
    ]
    new_fields = StructType.fromDDL("features array<double>, failure string")
    return map_batches(
        slices, encode_batches, StructType([*passthrough_fields, *new_fields])
    )


def explode_band_levels(
    features_df: DataFrame, *keep: str, n_listed: Column | None = None
) -> DataFrame:
    """Explode `features` into `band` (1-based, up to any `n_listed`), `mean_level`, `sd_level`."""
    n_bands = F.expr("int(size(features) / 2)")
    means = F.slice("features", 1, n_bands if n_listed is None else n_listed)
    stddevs = F.slice("features", n_bands + 1, F.size(means))
    levels = F.arrays_zip(means, stddevs).cast(
        "array<struct<mean_level double, sd_level double>>"
    )
    return features_df.select(
        *keep, F.posexplode(levels).alias("n", "levels")
    ).selectExpr(*keep, "n + 1 AS band", "levels.*")


def cache_encoder_loader(load: Callable[..., Encoder]) -> Callable:
    """Wrap `load` for `encode_batch`, with an LRU cache of encoders and load errors."""
    return lru_cache(_ENCODER_CACHE_SIZE)(partial(_try_call, load))


def encode_batch(
    batch: pa.RecordBatch, get_encoder: Callable, by: tuple[str, ...]
) -> tuple[pa.Array, pa.Array]:
    """Encode rows grouped by encoder and audio format, bisecting on error to isolate bad rows."""
    lengths = pc.binary_length(batch["pcm"]).fill_null(0).to_numpy()
    group_keys = batch.select([*by, "sample_rate", "channels"]).to_pandas()[lengths > 0]
    # Position 0 holds the null used for rows without features.
    arrays = [pa.nulls(1, pa.list_(pa.float64()))]
    positions = np.zeros(len(batch), np.int64)
    failures, offset = np.full(len(batch), None), 1
    for (*encoder_key, rate, channels), group in group_keys.groupby(list(group_keys)):
        indices = group.index.to_numpy()
        encode, failures[indices] = get_encoder(*encoder_key)
        # Models mostly fail on short audio, so sorting by length keeps failing rows together.
        pending = (
            [indices[np.argsort(lengths[indices], kind="stable")]] if encode else []
        )
        while pending:
            indices = pending.pop()
            vectors, failure = _try_call(
                encode, batch["pcm"].take(indices), int(rate), int(channels)
            )
            if failure is None:
                arrays.append(from_matrix(np.asarray(vectors, np.float64)))
                positions[indices], offset = offset + np.arange(
                    len(indices)
                ), offset + len(indices)
            elif len(indices) > 1:
                pending += np.array_split(indices, 2)
            else:
                failures[indices] = failure
    return pa.concat_arrays(arrays).take(positions), pa.array(failures, pa.string())


def _nullify_short_pcm(slices: DataFrame) -> DataFrame:
    return slices.withColumn("pcm", F.expr(f"if({_HAS_WINDOW_EXPR}, pcm, NULL)"))


def _try_call(function: Callable, *arguments) -> tuple[object, str | None]:
    """Call user code with retries; return `(result, None)`, or `(None, message)` on bad input."""
    try:
        return RetryPolicy().attempt(function, *arguments), None
    except (MemoryError, ImportError, StorageError):
        raise
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"
