"""Test image transforms against naive reference implementations."""

import math
import struct

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyweir.images import steps, tensors
from tallyweir.images.draws import AugmentationSampler
from tallyweir.images.jobs import augment_folder, scan_folder
from tallyweir.plans import images
from tallyweir.sources.folders import unpack_files
from tallyweir.sources.outputs import read_published
from tallyweir.sources.tables import read_table
from tests.helpers import collect_sorted_rows, write_tables

MEANS = np.array([0.485, 0.456, 0.406])
DEVIATIONS = np.array([0.229, 0.224, 0.225])
SHAPES = [
    (1, 1, 3),
    (1, 40, 1),
    (300, 2, 3),
    (230, 500, 3),
    *[(5 + index, 31 - index, 1 + index % 2 * 2) for index in range(26)],
]
IMAGES = {
    3 * index - 9: np.random.default_rng(index).integers(0, 256, shape, np.uint8)
    for index, shape in enumerate(SHAPES)
}
UNDECODABLE_IMAGES = [
    (-1, -1, 1, b"x"),
    (None, 1, 1, b"x"),
    (1, 1, 2, b"xx"),
    (2, 2, 1, b"x"),
    (1, 1, 1, None),
    (2**31 - 1,) * 2 + (3, b""),
]
COLOUR = (200, 120, 40)


def reference_resize(image):
    for axis in (0, 1):
        size, slices = image.shape[axis], []
        scale = size / 224
        for i in range(224):
            weights = [
                max(0, 1 - abs(j + 0.5 - (i + 0.5) * scale) / max(scale, 1))
                for j in range(size)
            ]
            slices.append(np.average(image, axis, weights))
        image = np.stack(slices, axis)
    return image


def reference_rotate(image, degrees):
    height, width, _ = image.shape
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))
    rotated = np.zeros_like(image)
    for row, column in np.ndindex(height, width):
        x = column - (width - 1) / 2
        y = row - (height - 1) / 2
        source = round(x * sin + y * cos + (height - 1) / 2), round(
            x * cos - y * sin + (width - 1) / 2
        )
        if 0 <= source[0] < height and 0 <= source[1] < width:
            rotated[row, column] = image[source]
    return rotated


def reference_to_tensor(image):
    return ((image / 255 - MEANS) / DEVIATIONS).transpose(2, 0, 1)


def decode_image(pixels, height, width):
    return np.frombuffer(pixels, np.uint8).reshape(height, width, -1)


def encode(spark, image, file_format="jpg"):
    """Encode an image with Java ImageIO via an intermediate BMP. The width must be a multiple of 4."""
    height, width, channels = image.shape
    palette = (
        bytes(level for level in range(256) for _ in range(4)) if channels == 1 else b""
    )
    pixel_offset = 54 + len(palette)
    header = struct.pack(
        "<2sI4xIIiiHH24x",
        b"BM",
        pixel_offset + image.size,
        pixel_offset,
        40,
        width,
        height,
        1,
        8 * channels,
    )
    jvm = spark._jvm
    decoded = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(
            header + palette + image[::-1, :, ::-1].tobytes()
        )
    )
    encoded = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(decoded, file_format, encoded)
    return bytes(encoded.toByteArray())


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    solid_jpeg = encode(spark, np.full((10, 16, 3), COLOUR, np.uint8))
    noisy_jpeg = encode(spark, IMAGES[0])
    # The empty, truncated and text files are intentionally corrupt.
    files = {
        "images/plain (1).JPEG": solid_jpeg,
        "images/_same 100%+_JPEG": solid_jpeg + b"trailing bytes",
        "images/gray.JPEG": encode(spark, np.full((3, 8, 1), 90, np.uint8)),
        "images/lossless.JPEG": encode(spark, IMAGES[0], "png"),
        "images/cut.JPEG": noisy_jpeg[: len(noisy_jpeg) // 2],
        "images/empty.JPEG": b"",
        "images/text.JPEG": b"upload failed",
        "images/lower.jpeg": solid_jpeg,
        "images/deeper/plain.JPEG": solid_jpeg,
        "images/year=2025/plain.JPEG": solid_jpeg,
    }
    pixel_rows = [
        (image_id, *image.shape, image.tobytes()) for image_id, image in IMAGES.items()
    ]
    pixel_rows += [
        (3 * index + 1, *row) for index, row in enumerate(UNDECODABLE_IMAGES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("images"),
        image_pixels=pixel_rows,
        image_files=files.items(),
    )


def pair_with_originals(result_df):
    rows = result_df.collect()
    assert sorted(row.image_id for row in rows) == list(IMAGES)
    return [(row, IMAGES[row.image_id]) for row in rows]


def test_resize(spark, data_dir):
    for row, image in pair_with_originals(images.image_resize(spark, data_dir)):
        assert (row.height, row.width, row.channels) == (224, 224, image.shape[2])
        assert (
            np.abs(decode_image(row.pixels, 224, 224) - reference_resize(image)).max()
            <= 0.501
        )


def test_crop(spark, data_dir):
    for row, image in pair_with_originals(images.image_random_crop(spark, data_dir)):
        cropped = image[row.crop_top :, row.crop_left :][
            : row.crop_height, : row.crop_width
        ]
        assert (
            cropped.shape == (row.crop_height, row.crop_width, row.channels)
            and min(row.crop_top, row.crop_left) >= 0
        )
        assert (
            np.abs(decode_image(row.pixels, 224, 224) - reference_resize(cropped)).max()
            <= 0.501
        )


def test_flip(spark, data_dir):
    for row, image in pair_with_originals(images.image_random_flip(spark, data_dir)):
        axes = [axis for axis, flipped in enumerate((row.vflip, row.hflip)) if flipped]
        assert row.pixels == np.flip(image, axes).tobytes()


def test_rotation(spark, data_dir):
    for row, image in pair_with_originals(
        images.image_random_rotation(spark, data_dir)
    ):
        assert row.pixels == reference_rotate(image, row.angle).tobytes()


def test_grayscale(spark, data_dir):
    valid_df = steps.filter_valid_images(read_table(spark, data_dir, "image_pixels"))
    for row, image in pair_with_originals(
        steps.random_grayscale(
            valid_df, AugmentationSampler("image_id", gray_probability=0.5)
        )
    ):
        expected = (
            (image @ [0.2989, 0.587, 0.114])[..., None]
            if row.gray and row.channels == 3
            else image
        )
        assert len(row.pixels) == image.size
        assert (
            np.abs(
                decode_image(row.pixels, row.height, row.width) - expected.astype(float)
            ).max()
            <= 0.501
        )


def test_normalize(spark, data_dir):
    for row, image in pair_with_originals(images.image_normalize(spark, data_dir)):
        np.testing.assert_allclose(
            np.reshape(row.tensor, row.shape), reference_to_tensor(image), atol=1e-6
        )


def test_batches_images_in_id_order(spark, data_dir, tmp_path):
    valid_df = steps.filter_valid_images(
        read_table(spark, data_dir, "image_pixels")
    ).repartition(3)
    batches_df = tensors.publish_tensors(
        tensors.batch_images(valid_df, 8), str(tmp_path), 8
    )
    expected_tensors = {
        image_id: reference_to_tensor(reference_resize(image))
        for image_id, image in IMAGES.items()
    }
    for batch_id, image_ids, shape, tensor in collect_sorted_rows(batches_df):
        assert image_ids == list(IMAGES)[8 * batch_id : 8 * batch_id + 8]
        expected = np.concatenate(
            [expected_tensors[image_id] for image_id in image_ids]
        )
        np.testing.assert_allclose(
            np.frombuffer(tensor, "<f4").reshape(shape), expected, atol=0.01
        )
    for index, (image_id, *assignment, means) in enumerate(
        collect_sorted_rows(tensors.build_batch_index(batches_df))
    ):
        assert assignment == [index // 8, index % 8, 8 if index < 24 else 6]
        assert means == pytest.approx(
            expected_tensors[image_id].mean(axis=(1, 2)), abs=0.01
        )


def test_sampler_matches_expected_distributions_regardless_of_partitioning(spark):
    def sample_params(num_partitions, seed=0):
        sampler = AugmentationSampler("id", seed)
        box = sampler.crop_box(lit(224), lit(224))
        columns = [
            *sampler.flips().values(),
            sampler.gray(),
            sampler.angle(),
            *[box[index] for index in range(4)],
        ]
        return np.array(
            spark.range(20_000, numPartitions=num_partitions)
            .select(*columns)
            .collect(),
            float,
        )

    samples = sample_params(2)
    assert np.array_equal(samples, sample_params(5)) and not np.array_equal(
        samples, sample_params(2, seed=1)
    )
    angle, top, left, height, width = samples[:, 3:].T
    assert samples[:, :3].mean(axis=0) == pytest.approx([0.25, 0.25, 0.1], abs=0.01)
    assert np.quantile(angle, [0, 0.25, 0.5, 0.75, 1]) == pytest.approx(
        [-45, -22.5, 0, 22.5, 45], abs=1
    )
    relative_offsets = [(top + 0.5) / (225 - height), (left + 0.5) / (225 - width)]
    assert (
        np.abs(
            np.corrcoef([*samples[:, :4].T, *relative_offsets, height]) - np.eye(7)
        ).max()
        < 0.03
    )
    assert (
        np.mean(relative_offsets) == pytest.approx(0.5, abs=0.01)
        and 0 < np.min(relative_offsets)
        and np.max(relative_offsets) < 1
    )
    assert 0.075 < (height * width).min() / 224**2 < 0.085
    assert np.abs(np.log(width / height)).max() < math.log(4 / 3) + 0.02


def test_extreme_aspect_ratio_falls_back_to_centre_crop(spark):
    assert spark.range(1).select(
        AugmentationSampler("id").crop_box(lit(3), lit(401))
    ).first()[0] == [0, 198, 3, 4]


def test_scan_decodes_valid_images_and_flags_corrupt_files(spark, data_dir):
    results_by_path = {
        path: fields
        for path, _, *fields in collect_sorted_rows(
            images.image_folder_scan(spark, data_dir)
        )
    }
    decode_failure = [False, *[None] * 6]
    assert results_by_path == {
        "images/plain (1).JPEG": pytest.approx([True, 10, 16, 3, *COLOUR], abs=1.5),
        "images/_same 100%+_JPEG": pytest.approx([True, 10, 16, 3, *COLOUR], abs=1.5),
        "images/gray.JPEG": [True, 3, 8, 1, 90, 90, 90],
        "images/lossless.JPEG": pytest.approx(
            [True, 230, 500, 3, *IMAGES[0].mean(axis=(0, 1))]
        ),
        **dict.fromkeys(
            ["images/cut.JPEG", "images/empty.JPEG", "images/text.JPEG"], decode_failure
        ),
    }


def test_scan_includes_hidden_files(spark, data_dir, tmp_path):
    content = dict(collect_sorted_rows(read_table(spark, data_dir, "image_files")))[
        "images/gray.JPEG"
    ]
    (tmp_path / "in").mkdir()
    for name, end in {
        "a.JPEG": None,
        "_DSC0001.JPEG": None,
        ".b.JPEG": None,
        "_cut.JPEG": -3,
    }.items():
        (tmp_path / "in" / name).write_bytes(content[:end])
    inventory_df = scan_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    expected = [
        ("in/.b.JPEG", 8),
        ("in/_DSC0001.JPEG", 8),
        ("in/_cut.JPEG", None),
        ("in/a.JPEG", 8),
    ]
    assert collect_sorted_rows(inventory_df, "file_path", "width") == expected


def test_augment_plan_matches_job_output(spark, data_dir, tmp_path):
    source_dir = (
        unpack_files(
            read_table(spark, data_dir, "image_files"), str(tmp_path / "files")
        )
        + "/images"
    )
    plan_df = images.image_augment(spark, data_dir)
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        augment_folder(spark, source_dir, str(tmp_path)), *plan_df.columns
    )
    assert ("images/_same 100%+_JPEG",) in collect_sorted_rows(plan_df, "file_path")


def test_grayscale_plan_converts_only_flagged_images(spark, data_dir):
    results = list(
        pair_with_originals(images.image_random_grayscale(spark, data_dir, seed=1))
    )
    assert 0 < sum(row.gray for row, _ in results) < len(results) / 3
    for row, image in results:
        expected = (
            (image @ [0.2989, 0.587, 0.114])[..., None]
            if row.gray and row.channels == 3
            else image
        )
        assert (
            np.abs(
                decode_image(row.pixels, row.height, row.width) - expected.astype(float)
            ).max()
            <= 0.501
        )


def test_batching_plan_assigns_every_image_to_a_batch(spark, data_dir):
    assignments = [
        row[:4]
        for row in collect_sorted_rows(
            images.image_tensor_batches(spark, data_dir, batch_size=16)
        )
    ]
    assert assignments == [
        (image_id, index // 16, index % 16, 16 if index < 16 else 14)
        for index, image_id in enumerate(IMAGES)
    ]


def test_augment_job_applies_sampled_params_and_is_idempotent(
    spark, data_dir, tmp_path
):
    source_dir = (
        unpack_files(
            read_table(spark, data_dir, "image_files"), str(tmp_path / "files")
        )
        + "/images"
    )
    output_rows = collect_sorted_rows(
        augment_folder(spark, source_dir, str(tmp_path), seed=3)
    )
    assert len(output_rows) == 4 and output_rows == collect_sorted_rows(
        augment_folder(spark, source_dir, str(tmp_path), seed=3)
    )
    quarantine_df = read_published(spark, str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantine_df, "reason") == [
        ("cut_off",),
        ("empty",),
        ("not_an_image",),
    ]

    [lossless_row] = [row for row in output_rows if "lossless" in row[0]]
    _, (top, left, height, width), hflip, vflip, angle, gray, shape, tensor, means = (
        lossless_row
    )
    assert means == pytest.approx(
        np.frombuffer(tensor, "<f4").reshape(3, -1).mean(axis=1, dtype=float)
    )
    cropped = reference_resize(
        reference_resize(IMAGES[0])[top : top + height, left : left + width]
    )
    rotated = reference_rotate(
        np.flip(
            cropped, [axis for axis, flipped in enumerate((vflip, hflip)) if flipped]
        ),
        angle,
    )
    expected = reference_to_tensor(
        (rotated @ [0.2989, 0.587, 0.114])[..., None] if gray else rotated
    )
    np.testing.assert_allclose(
        np.frombuffer(tensor, "<f4").reshape(shape), expected, atol=0.03
    )
