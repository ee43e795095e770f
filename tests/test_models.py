import json
import os
import random

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, format_string, length, lit, repeat

from tallyweir.models import tasks
from tallyweir.models.jobs import run_inference_job, embed_folder, open_model
from tallyweir.models.onnx import OnnxModel
from tallyweir.models.requests import parse_requests
from tallyweir.models.runtime import ModelSpec
from tallyweir.plans.models import embed_plain_files
from tallyweir.plans.models_sql import LINE_VECTORS
from tallyweir.session import settings
from tallyweir.sources.outputs import read_published
from tests import odd_data, onnx_archives
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)

TOKENS = ["a", "b", "c", "[START_REF]", "</s>"]


def test_model_loads_once_per_worker_and_batches_at_most_32_sentences(spark):
    class SpyModel:
        """Fake model whose embeddings record its process ID, instance ID and batch size."""

        def __init__(self, _location):
            self.instance = random.SystemRandom().randrange(2**24)

        def encode(self, sentences):
            vector = [os.getpid(), self.instance, len(sentences)]
            return np.array([vector] * len(sentences)), np.ones(len(sentences), int)

    records_df = spark.range(40, numPartitions=40).withColumn(
        "sentences", array_repeat(lit("x"), 70)
    )
    embedded_df = tasks.embed_sentences(records_df, ModelSpec(SpyModel, "nowhere"))
    vectors = [vector for (vector,) in collect_sorted_rows(embedded_df, "embedding")]
    assert (
        len(vectors) == 40 * 70
        and max(batch_size for _, _, batch_size in vectors) == 32
    )
    assert (
        len({(pid, instance_id) for pid, instance_id, _ in vectors})
        == len({pid for pid, _, _ in vectors})
        < 40
    )
    assert "Exchange" not in get_physical_plan(embedded_df)


def test_embedding_job_writes_one_line_per_input_line(spark, tmp_path, odd_dir):
    (tmp_path / "in/deeper").mkdir(parents=True)
    # The second line is intentionally truncated.
    (tmp_path / "in/a.jsonl").write_text(
        '{"inputs": ["cat", "unknown"]}\n{"inputs": [\n\n'
    )
    (tmp_path / "in/deeper/b.jsonl").write_text('{"inputs": "Cat"}')
    model = open_model(spark, f"{odd_dir}/model_vocab.parquet", "feature-extraction")
    embed_folder(spark, model, str(tmp_path / "in"), str(tmp_path / "out"))
    records = [
        json.loads(line)
        for path in tmp_path.glob("out/embeddings/version-*/*.json")
        for line in path.read_text().splitlines()
    ]
    first_elements = {
        record["record_id"]: record["embeddings"] and record["embeddings"][0]
        for record in records
    }
    assert first_elements == {0: 0.375, 1: None, 2: None, 3: 0.75}
    lineage = sorted(
        (record["record_id"], record["file_path"], record["line_number"])
        for record in records
    )
    assert lineage == [
        (0, "a.jsonl", 1),
        (1, "a.jsonl", 2),
        (2, "a.jsonl", 3),
        (3, "deeper/b.jsonl", 1),
    ]
    quarantine_df = read_published(spark, str(tmp_path / "out/quarantine"))
    assert collect_sorted_rows(quarantine_df, "record_id", "form") == [
        (1, "bad_json"),
        (2, "bad_json"),
    ]


@pytest.mark.parametrize("split_bytes", ["97", "128m"])
def test_requests_are_delimited_only_by_lf_for_any_file_name_and_split_size(
    spark, tmp_path, split_bytes
):
    rng = random.Random(0)
    file_names = ["a.jsonl", "_b.jsonl", ".c", "_2026/d 100%+[1].jsonl", "e:f/é.txt"]
    # Some bodies are intentionally split by a line break.
    bodies = [
        '{"inputs":\r["cat"]}',
        '{"inputs": "dog"}\r',
        '{"inputs":\n"cat"}',
        "",
        "\n",
        "\r",
        '{"inputs": "b2"}',
    ]
    bodies += [
        '{"inputs": "cat"}\n{"inputs": "dog"}',
        '{"inputs": "cat\u2028dog\x85%s"}' % ("b2 " * 90),
    ]
    requests = [
        (request_id, rng.choice(file_names), rng.choice(bodies))
        for request_id in rng.sample(range(-99, 99), 80)
    ]
    data_dir = write_tables(
        tmp_path, embed_requests=requests, model_vocab=odd_data.model_vocab()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        embedded_df = embed_plain_files(spark, data_dir)
    assert_matches_sql(embedded_df, data_dir, LINE_VECTORS)


def test_embeddings_are_empty_without_request_files(spark, empty_dir):
    assert embed_plain_files(spark, empty_dir).isEmpty()


def test_unknown_task_raises(spark):
    with pytest.raises(ValueError, match="Unknown task"):
        tasks.run_task(
            create_df(spark, [], "inputs string"), ModelSpec(str, ""), "fortune-telling"
        )


def make_onnx_files(projection, **config):
    """Build the files for an ONNX model whose output for token i is row i of `projection`."""
    graph = onnx_archives.make_token_model(np.eye(len(TOKENS) + 1), projection)
    return onnx_archives.make_model_files(
        graph, onnx_archives.make_word_tokenizer(TOKENS, TOKENS[3:]), **config
    )


def run_task_from_archive(spark, tmp_path, files, task, texts):
    (tmp_path / "model.tar.gz").write_bytes(onnx_archives.make_archive(files))
    model = open_model(spark, str(tmp_path / "model.tar.gz"), task)
    return tasks.run_task(
        create_df(spark, enumerate(texts), "id int, inputs string"), model, task
    ).drop("refusal")


def test_onnx_encoder_does_not_truncate_texts_exceeding_context_length(spark, tmp_path):
    files = make_onnx_files(np.eye(6)[:, :2], max_position_embeddings=4)
    embedded_df = run_task_from_archive(
        spark,
        tmp_path,
        files,
        "feature-extraction",
        ["A b", "a " * 198 + "b b", "", None],
    )
    assert_rows_equal(
        embedded_df,
        [(0, [0.5, 0.5]), (1, [0.99, 0.01]), (2, [0.0, 0.0]), (3, None)],
        tolerance=1e-6,
    )


def test_onnx_classifier_returns_probabilities(spark, tmp_path):
    scored_df = run_task_from_archive(
        spark,
        tmp_path,
        make_onnx_files(np.eye(6)[:, :2] * np.log(3)),
        "text-classification",
        ["b", "a b", None],
    )
    assert_rows_equal(
        scored_df, [(0, 1, 1, 0.75), (1, 2, 0, 0.5), (2, 0, None, None)], tolerance=1e-6
    )


def test_onnx_language_model_generates_citations_until_eos_token(spark, tmp_path):
    # Next-token mapping: a -> a, b -> c, c -> EOS, [START_REF] -> b.
    files = make_onnx_files(np.eye(6)[[0, 2, 4, 1, 4, 4]], eos_token_id=4)
    citations_df = run_task_from_archive(
        spark, tmp_path, files, "citation", ["c", "a " * 5000, None]
    )
    assert_rows_equal(citations_df, [(0, "b c", 3), (1, "b c", 3), (2, None, None)])
    assert_rows_equal(
        run_task_from_archive(spark, tmp_path, files, "text-generation", ["a", ""]),
        [(0, " ".join("a" * 20), 20), (1, "", 0)],
    )


def test_prompt_exceeding_configured_context_length_is_quarantined_not_truncated(
    spark, tmp_path
):
    (tmp_path / "model.tar.gz").write_bytes(
        onnx_archives.make_archive(
            make_onnx_files(np.eye(6), max_position_embeddings=4)
        )
    )
    model = open_model(spark, str(tmp_path / "model.tar.gz"), "text-generation")
    requests_df = create_df(
        spark, [(1, "a a a"), (2, "a a a a a")], "request_id bigint, inputs string"
    )
    assert_rows_equal(
        run_inference_job(requests_df, model, "text-generation", str(tmp_path / "out")),
        [(1, "a a", 2), (2, None, None)],
    )
    quarantine_df = read_published(spark, str(tmp_path / "out/quarantine"))
    assert_rows_equal(
        quarantine_df, [(2, "The prompt has 5 tokens, but the model reads at most 4")]
    )


def test_onnx_model_loads_from_directory(tmp_path):
    for name, content in make_onnx_files(np.eye(6)).items():
        (tmp_path / name).write_bytes(content)
    vectors, token_counts = OnnxModel(str(tmp_path)).encode(["c"])
    assert (vectors.tolist(), token_counts.tolist()) == ([[0, 0, 1, 0, 0, 0]], [1])


@pytest.mark.parametrize("cached", [False, True])
@pytest.mark.parametrize("context", [12, 64])
def test_batched_generation_matches_per_prompt_greedy_decoding(
    tmp_path, cached, context
):
    rng = np.random.default_rng(0)
    embedding = rng.integers(-5, 6, (30, 8))
    projection = rng.integers(-5, 6, (8, 30))
    graph = onnx_archives.make_context_model(embedding, projection, cached)
    tokenizer = onnx_archives.make_word_tokenizer(TOKENS)
    files = onnx_archives.make_model_files(
        graph, tokenizer, max_position_embeddings=context, eos_token_id=[3, 4]
    )
    (tmp_path / "model.tar.gz").write_bytes(onnx_archives.make_archive(files))

    def greedy_decode(prompt):
        tokens = list(prompt)
        for _ in range(10):
            token_vectors = embedding[tokens]
            tokens.append(
                int(
                    (
                        token_vectors.sum(axis=0) * token_vectors[-1] @ projection
                    ).argmax()
                )
            )
            if tokens[-1] in (3, 4) or len(tokens) > context:
                break
        return tokens

    prompts = [rng.integers(0, 30, 1 + index % 9).tolist() for index in range(50)]
    assert OnnxModel(str(tmp_path / "model.tar.gz")).generate(prompts, 10) == list(
        map(greedy_decode, prompts)
    )


def test_parse_requests_does_not_truncate_long_sentences(spark):
    body = format_string('{"inputs": "%s"}', repeat(lit("cat "), col("n_words")))
    parsed_df = parse_requests(
        spark.range(5_100_000, 5_100_001).toDF("n_words").select(body.alias("body"))
    )
    assert collect_sorted_rows(
        parsed_df.select("form", length(col("sentences")[0]))
    ) == [("string", 20_400_000)]


def test_parse_requests_skips_non_string_item_with_duplicate_keys(spark):
    parsed_df = parse_requests(
        create_df(spark, [('{"inputs":["a",{"k":1,"k":2},"b"]}',)], "body string")
    )
    assert collect_sorted_rows(parsed_df, "form", "sentences") == [("list", ["a", "b"])]
