"""Test the corpus subcommands, chaining each on the previous one's output. All texts and hosts are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm import corpus
from tickloom.llm.cli import main


def test_subcommands_convert_pages_to_token_shards(spark, tmp_path):
    passage = corpus.random_text(60, "passage")
    phrase = corpus.random_text(12, "phrase")
    texts = [corpus.random_text(40, i) for i in range(12)]
    texts += ["too short", texts[1]]
    texts += [
        f"{corpus.random_text(30, (i, suffix))} {suffix}"
        for suffix in (passage, phrase)
        for i in range(2)
    ]
    rows = corpus.make_document_rows(texts, lang="xx", source="web", quality=1)
    pages = [{**row, "url": f"https://site.test/{row['doc_id']}"} for row in rows]
    paths = [tmp_path / "pages.parquet"]
    pq.write_table(pa.Table.from_pylist(pages), paths[0])
    (tmp_path / "rules.csv").write_text("host,path,verdict\nsite.test,/0,block\n")
    (tmp_path / "weights.csv").write_text("source,weight\nweb,1\n")

    def run_cli(command, *options):
        paths.append(tmp_path / command)
        assert main([command, *map(str, [*paths[-2:], *options])], spark) == 0
        return pq.read_table(paths[-1]).sort_by("doc_id").to_pydict()

    assert run_cli("filter-urls", "--rules", tmp_path / "rules.csv")["doc_id"] == list(
        range(1, 18)
    )
    assert set(
        run_cli("identify-language", "--examples", paths[0])["nearest_language"]
    ) == {"xx"}
    assert set(range(18)) - set(
        run_cli("filter-quality", "--labels", paths[0])["doc_id"]
    ) == {0, 12}
    assert set(range(18)) - set(run_cli("drop-near-copies")["doc_id"]) == {0, 12, 13}
    byte_deduped_text = " ".join(run_cli("cut-bytes")["text"])
    assert passage not in byte_deduped_text and phrase in byte_deduped_text
    cleaned = run_cli("cut-words", "--window", 12)["text"]
    assert phrase not in " ".join(cleaned) and cleaned[:11] == texts[1:12]
    assert Counter(
        run_cli("mix", "--weights", tmp_path / "weights.csv", "--share", 2)["text"]
    ) == Counter(cleaned * 2)
    assert set(run_cli("shard", "--shards", 3)["shard"]) == {0, 1, 2}
    assert "text" not in run_cli("encode")
    assert Counter(raw.decode() for raw in run_cli("decode")["bytes"]) == Counter(
        cleaned * 2
    )


def test_link_vectors_uses_cosine_threshold(spark, tmp_path):
    pq.write_table(
        pa.table(
            {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [1.0, 0.5], [0.0, 1.0]]}
        ),
        tmp_path / "in",
    )
    main(
        [
            "link-vectors",
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            "--threshold",
            "0.8",
        ],
        spark,
    )
    assert pq.read_table(tmp_path / "out").sort_by("vec_id")[
        "component_id"
    ].to_pylist() == [1, 1, 3]


def test_existing_output_directory_is_not_overwritten(spark, sample, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        main(["encode", f"{sample}/documents.parquet", str(tmp_path)], spark)
