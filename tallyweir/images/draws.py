"""Random augmentation parameters as Spark columns.

Each parameter is derived from a hash of the seed and the image ID. Retried tasks therefore produce
identical pixels, and the parameters can be stored, filtered and audited like any other column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    get,
    least,
    lit,
    rint,
    sequence,
    sqrt,
    transform,
)

from tallyweir.functions.numbers import uniform

_CROP_ATTEMPTS = 10


@dataclass(frozen=True)
class AugmentationSampler:
    """Sample parameters per image, identified by column `key`. Defaults follow standard ImageNet training."""

    key: str
    seed: int = 0
    flip_probability: float = 0.25
    gray_probability: float = 0.1
    max_degrees: float = 45.0
    crop_area: tuple[float, float] = (0.08, 1.0)
    crop_aspect: tuple[float, float] = (3 / 4, 4 / 3)

    def _between(
        self, low: float, high: float | Column, *labels: str | Column
    ) -> Column:
        return low + (high - low) * uniform(self.seed, col(self.key), *labels)

    def flips(self) -> dict[str, Column]:
        """Sample independent `hflip` and `vflip` flags."""
        return {
            name: self._between(0, 1, name) < self.flip_probability
            for name in ("hflip", "vflip")
        }

    def gray(self) -> Column:
        return self._between(0, 1, "gray") < self.gray_probability

    def angle(self) -> Column:
        return self._between(-self.max_degrees, self.max_degrees, "angle")

    def crop_box(self, height: Column, width: Column) -> Column:
        """Return a randomly positioned [top, left, height, width] box using the first of ten sampled sizes that fits.

        If none fits, fall back to the largest centre crop with an allowed aspect ratio.
        """
        min_aspect, max_aspect = self.crop_aspect

        def sample_size(attempt: Column) -> Column:
            area = self._between(*self.crop_area, "area", attempt) * height * width
            aspect = exp(
                self._between(
                    math.log(min_aspect), math.log(max_aspect), "aspect", attempt
                )
            )
            return array(rint(sqrt(area / aspect)), rint(sqrt(area * aspect)))

        def fits_in_image(size: Column) -> Column:
            return size[0].between(1, height) & size[1].between(1, width)

        def position_crop(size: Column) -> Column:
            top = self._between(0, height - size[0] + 1, "top")
            left = self._between(0, width - size[1] + 1, "left")
            return concat(array(top, left), size)

        candidate_sizes = transform(sequence(lit(1), lit(_CROP_ATTEMPTS)), sample_size)
        random_box = get(
            transform(F.filter(candidate_sizes, fits_in_image), position_crop), 0
        )
        box_height = least(height, rint(width / min_aspect))
        box_width = least(width, rint(height * max_aspect))
        fallback_box = array(
            (height - box_height) / 2, (width - box_width) / 2, box_height, box_width
        )
        return coalesce(random_box, fallback_box).cast("array<int>")
