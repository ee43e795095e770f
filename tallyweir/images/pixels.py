"""Single-image transforms on uint8 NumPy arrays of shape (height, width, channels)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

# Standard ImageNet input size and per-channel RGB means and standard deviations.
IMAGE_SIZE = 224
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)
# RGB luma coefficients (ITU-R BT.601).
LUMA_WEIGHTS = (0.2989, 0.587, 0.114)

# Per-channel lookup tables mapping each uint8 value to its normalized value.
_NORMALIZATION_LUT = [
    ((np.arange(256) / 255 - mean) / std).astype("<f4")
    for mean, std in zip(CHANNEL_MEANS, CHANNEL_STDS)
]


@lru_cache(maxsize=32)
def _triangle_filter(source: int, target: int) -> np.ndarray:
    """Build a (target, source) resampling weight matrix. The kernel widens when downsampling to reduce aliasing."""
    scale = source / target
    distance = np.abs(
        np.arange(source) + 0.5 - (np.arange(target)[:, None] + 0.5) * scale
    )
    weights = np.maximum(0, 1 - distance / max(scale, 1))
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)


def resize(image: np.ndarray, size: int = IMAGE_SIZE) -> np.ndarray:
    """Resize to a square using antialiased bilinear interpolation."""
    if image.shape[:2] == (size, size):
        return image
    channels_first = np.ascontiguousarray(image.transpose(2, 0, 1), dtype=np.float32)
    resized = (
        _triangle_filter(image.shape[0], size)
        @ channels_first
        @ _triangle_filter(image.shape[1], size).T
    )
    return np.rint(resized).astype(np.uint8).transpose(1, 2, 0)


def crop(image: np.ndarray, box: Sequence[int]) -> np.ndarray:
    top, left, height, width = box
    return image[top : top + height, left : left + width]


def flip(image: np.ndarray, horizontal: bool, vertical: bool) -> np.ndarray:
    return image[:: -1 if vertical else 1, :: -1 if horizontal else 1]


def rotate(image: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate counter-clockwise about the centre using nearest-neighbour interpolation and black fill."""
    height, width, channels = image.shape
    cos = np.cos(np.radians(degrees))
    sin = np.sin(np.radians(degrees))
    x = np.arange(width) - (width - 1) / 2
    y = np.arange(height)[:, None] - (height - 1) / 2
    # Out-of-bounds indices are clipped to a one-pixel black border.
    source_col = (
        np.rint(x * cos - y * sin + (width + 1) / 2).clip(0, width + 1).astype(np.intp)
    )
    source_row = (
        np.rint(x * sin + y * cos + (height + 1) / 2)
        .clip(0, height + 1)
        .astype(np.intp)
    )
    padded = np.pad(image, ((1, 1), (1, 1), (0, 0)))
    return padded.reshape(-1, channels).take(
        source_row * (width + 2) + source_col, axis=0
    )


def grayscale(image: np.ndarray) -> np.ndarray:
    """Convert RGB to three-channel grayscale. Single-channel images are returned unchanged."""
    if image.shape[2] == 1:
        return image
    return (
        np.rint(image @ np.float32(LUMA_WEIGHTS))
        .astype(np.uint8)[..., None]
        .repeat(3, axis=2)
    )


def to_tensor(image: np.ndarray) -> np.ndarray:
    """Return a (3, H, W) float32 tensor, scaled to [0, 1] and standardized. Grayscale is replicated across channels."""
    return np.stack(
        [
            lut.take(image[..., channel % image.shape[2]])
            for channel, lut in enumerate(_NORMALIZATION_LUT)
        ]
    )
