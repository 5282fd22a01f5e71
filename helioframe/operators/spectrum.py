"""The exact power spectrum of each site's full output series, without padding, tapering or averaging.

The Fourier transform is linear, so it is split into tiles (one block of values by one range of frequency bins)
that Spark computes independently and sums. Most series fit in one tile and need only a single FFT.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioframe.operators import blocks, segments, skew
from helioframe.operators.blocks import Record

TILE_SIZE = 65_536
TOP_PERIODS = 5


def _tile_transform(
    values: np.ndarray, first_pos: int, bins: np.ndarray, n: int
) -> np.ndarray:
    """Compute the contribution of `values`, starting at `first_pos`, to consecutive `bins` of an n-point DFT."""
    if len(values) == n:
        return np.fft.rfft(values)[bins]

    def twiddle(half_steps: np.ndarray) -> np.ndarray:
        return np.exp(-1j * np.pi * (half_steps % (2 * n)) / n)

    # Bluestein's identity 2jt = j^2 + t^2 - (j - t)^2 turns the sum over t into a convolution.
    t = np.arange(len(values))
    j = np.arange(len(bins))
    chirp = twiddle(-(np.arange(1 - len(values), len(bins)) ** 2))
    n_fft = 1 << len(chirp).bit_length()
    convolved = np.fft.ifft(
        np.fft.fft(values * twiddle(2 * bins[0] * t + t * t), n_fft)
        * np.fft.fft(chirp, n_fft)
    )
    return convolved[len(values) - 1 : len(chirp)] * twiddle(
        2 * bins * first_pos + j * j
    )


def periodogram(series: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Compute each site's periodogram from the result of `output_series`.

    Returns `frequency` (cycles per row) and `spectral_power` for each `bin_no` up to half the series length.
    """

    def transform_tiles(records: Iterator[Record]) -> Iterator[Record]:
        for tile in records:
            n = tile["n_hours"]
            bins = np.arange(
                tile["first_bin"], min(tile["first_bin"] + tile_size, n // 2 + 1)
            )
            partial_dft = _tile_transform(tile["deviation"], tile["first_pos"], bins, n)
            yield tile | {"re": partial_dft.real.copy(), "im": partial_dft.imag.copy()}

    packed = blocks.pack(
        series, ["site_id", "n_hours"], ["deviation"], block_rows=tile_size
    )
    tiles = packed.selectExpr(
        "*", f"explode(sequence(0, n_hours div 2, {tile_size})) AS first_bin"
    )
    schema = "site_id bigint, n_hours bigint, first_bin bigint, re array<double>, im array<double>"
    partials = segments.shared(
        blocks.map_records(tiles, transform_tiles, schema).repartition(
            "site_id", "first_bin"
        )
    )
    return (
        partials.selectExpr(
            "site_id", "n_hours", "first_bin", "im", "posexplode(re) AS (i, re)"
        )
        .groupBy("site_id", "n_hours", "first_bin", "i")
        .agg(
            F.expr(
                "(sum(re) * sum(re) + sum(im[i]) * sum(im[i])) / n_hours AS spectral_power"
            )
        )
        .selectExpr(
            "site_id",
            "n_hours",
            "first_bin + i AS bin_no",
            "bin_no / n_hours AS frequency",
            "spectral_power",
        )
    )


def strongest_periods(spectrum: DataFrame, top: int = TOP_PERIODS) -> DataFrame:
    """Return each site's `top` bins of a `periodogram` by share of total power. A constant series yields no rows."""
    bins = spectrum.filter("bin_no > 0")
    totals = (
        bins.groupBy("site_id")
        .agg(F.sum("spectral_power").alias("total_power"))
        .filter("total_power > 0")
    )
    rank_window = Window.partitionBy("site_id").orderBy(
        F.expr("round(power_share, 9)").desc(), "bin_no"
    )
    return (
        skew.fixed_salt_join(bins, totals, ["site_id"], spread_by="bin_no")
        .selectExpr("*", "try_divide(spectral_power, total_power) AS power_share")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top}")
        .selectExpr(
            "site_id",
            "place",
            "bin_no",
            "n_hours / bin_no AS period_hours",
            "spectral_power",
            "power_share",
        )
    )
