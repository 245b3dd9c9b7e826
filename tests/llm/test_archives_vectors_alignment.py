"""Web archives, whitening and token alignment against brute force and exact round trips.

All pages, vectors and texts are made up for these tests.
"""

import base64
import collections
import hashlib
import io
import os

import numpy as np
import pytest

from featureworks.llm.exact_spectrum import characteristic_polynomial, components, largest_roots
from featureworks.llm.token_alignment import align_tokens, merge_path, overlaps
from featureworks.llm.web_archives import ArchiveWriter, page_record, read_archives, read_records, write_archives
from featureworks.llm.whitening import scatter, whiten
from featureworks.session import work_path

PAGES = "page_id long, url string, html string, digest string, original long, size int"  # clashing extra columns


def archive(spark, rows, **options):
    folder = work_path(spark, "archives")
    pages = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], PAGES)
    listed = write_archives(pages, folder, **options)
    return listed, {r.page_id: r for r in read_archives(listed, folder).collect()}


def test_archives_return_every_page(spark):
    rows = [(i, f"http://a.example/{i}", f"<p>page {i} says the same thing as ever</p>" * 20) for i in range(200)]
    rows += [(300, None, "twin €"), (301, "http://a.example/with space\n", "twin €"), (302, "u", None), (303, "u", ""),
             (304, "long", "x" * 3_000_000), (None, "no id", "twin €")]
    listed, got = archive(spark, rows)
    assert len(got) == len(rows)
    for page_id, url, html in rows:
        payload = (html or "").encode()
        row = got[page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if row.record_type == "response":
            assert row.intact and bytes(row.payload) == payload and row.refers_to is None
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {300: 301, 302: 303, None: 301}
    assert got[301].url == "http://a.example/with%20space%0A" and got[0].url == "http://a.example/0"


def test_small_payloads_are_never_revisits(spark):
    _, got = archive(spark, [(1, "a", "12345"), (2, "b", "12345"), (3, "c", "123456"), (4, "d", "123456")], least_bytes=6)
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None)}


def test_archives_are_closed_once_full(spark):
    text = np.random.default_rng(1).integers(0, 10**9, 1_200_000).astype(str)
    listed, got = archive(spark, [(i, "u", " ".join(text[i * 3000:i * 3000 + 3000])) for i in range(400)],
                          archive_bytes=200_000)
    assert listed.count() > 4 and len(got) == 400 and all(r.intact for r in got.values())


def test_no_pages(spark):
    listed, got = archive(spark, [])
    assert listed.count() == 0 and got == {}


def test_lost_records_are_noticed(spark):
    listed, _ = archive(spark, [(1, "u", "text")])
    with pytest.raises(Exception, match="lacks 1 of the records"):
        read_archives(listed.withColumn("records", listed.records + 1), work_path(spark, "archives")).collect()


def test_dictionary_leads_the_archive():
    class Kept(io.BytesIO):
        def close(self):
            pass

    stream = Kept()
    writer = ArchiveWriter(stream)
    for i in range(500):
        writer.add(page_record(i, "u", b"<html>some words that recur %d</html>" % i, 9, b"d" * 20, None, "now"))
    writer.close()
    data = stream.getvalue()
    assert data[:4] == bytes.fromhex("5d2a4d18") and len(data) == writer.size
    assert len(list(read_records(io.BytesIO(data)))) == 500


def test_characteristic_polynomial_and_roots():
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)
    assert characteristic_polynomial(matrix) == [-9, 15, -7, 1]          # (x - 1)(x - 3)^2
    assert [(r >> 128, m) for r, m in largest_roots([-9, 15, -7, 1], 3)] == [(3, 2), (1, 1)]
    values, vectors = components(matrix, 3)
    assert values == [3, 3, 1]
    assert np.allclose(vectors @ vectors.T, np.eye(3)) and np.allclose(matrix.astype(float) @ vectors[0], 3 * vectors[0])


def test_spectrum_against_floating_point():
    random = np.random.default_rng(3)
    rows = random.integers(-300, 300, (90, 12)) @ random.integers(-3, 4, (12, 20))   # rank 12 of 20
    matrix = (rows.T @ rows).astype(object)
    values, vectors = components(matrix, 32)
    want, axes = np.linalg.eigh(matrix.astype(float))
    assert len(values) == 12 and np.allclose(values, want[::-1][:12], rtol=1e-9)
    assert np.allclose(np.abs((vectors * axes.T[::-1][:12]).sum(axis=1)), 1)


def test_scatter_is_exact():
    rows = np.random.default_rng(4).integers(-2**55, 2**55, (50, 4))
    exact = rows.astype(object)
    assert (scatter(rows) == exact.T @ exact).all()


def test_whitening(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(0, 1, (700, 6)) @ random.normal(0, 1, (6, 6))).tolist()
    odd = [None, [], [None] * 6, [float("nan")] + [1.0] * 5, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, 7) for i, v in enumerate(vectors + odd + vectors[:3])]
    got = {r.vec_id: r for r in whiten(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, n int").repartition(5), most=4).collect()}
    kept = [i for i, v, _ in rows if v and len(v) == 6 and v[0] is not None and np.isfinite(v).all()]
    assert sorted(got) == kept
    x = np.floor(64 * np.array([rows[i][1] for i in kept])) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    have = np.array([got[i].whitened for i in kept])
    assert np.allclose(have * np.sign((have * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(got[0].explained, (values[::-1] / values.sum())[:4]) and got[0].identity_error < 1e-10
    n, whole = len(kept), x.astype(int).astype(object)
    assert all(int(got[i].deviation) == sum((n * whole[k] - whole.sum(axis=0)) ** 2) for k, i in enumerate(kept))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_nothing_to_whiten(spark, rows):
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert all(r.whitened == [] and r.deviation == 0 for r in got) and len(got) == (2 if len(rows) == 2 else 0)


def test_pieces_of_a_merge_path_are_equal_and_find_all_overlaps():
    random = np.random.default_rng(6)
    for _ in range(150):
        end = int(random.integers(1, 50))
        a, b = (np.append(np.sort(random.choice(end, random.integers(0, end), replace=False)) + 1, end + 1)
                for _ in range(2))
        ranges = [list(zip([0, *x[:-1]], x)) for x in (a, b)]
        want = [(i, j, p[1] == q[1]) for i, p in enumerate(ranges[0]) for j, q in enumerate(ranges[1])
                if p[0] < q[1] and q[0] < p[1]]
        for piece in (1, 2, 5, 1000):
            at_a, at_b = merge_path(a, b, piece)
            assert (np.diff(at_a + at_b)[:-1] == piece).all()
            assert list(zip(*(x.tolist() for x in overlaps(a, b, piece)))) == want


def test_alignment_against_brute_force(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    files = [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = ["The cat sat on the mat.", "The cat sat on the mat.", " two  spaces\n and\n\n  lines ", None, "", " ", "x ",
             "<|endoftext|> and </s>", "naïve 你好 🙂 ÿ", "a ▁ mark", "tab\there", "word " * 3000, "supercalifragilistic" * 50]
    rows = [(i, t, -1, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in align_tokens(
        spark.createDataFrame(rows, "doc_id int, text string, slice int, pairs string").repartition(3), *files).collect()}

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    table = {c: i for i, c in enumerate(_byte_alphabet())}

    def tokens(text):
        ids = a.encode(" " + text, add_special_tokens=False).ids
        other = b.encode(text)
        return ([(i, bytes(table[c] for c in a.id_to_token(i))) for i in ids],
                [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in other])

    links, groups = {}, {}
    for i, text in enumerate(texts):
        left, right = tokens(text) if text else ([], [])
        if not b"".join(s for _, s in left) == b"".join(s for _, s in right) == f" {text}".encode():
            left = right = []
        links[i], groups[i], x, y, at_x, at_y = [], [], 0, 0, 0, 0
        open_ = [[], []]
        while x < len(left):
            links[i].append((left[x][0], right[y][0]))
            end_x, end_y = at_x + len(left[x][1]), at_y + len(right[y][1])
            if end_x <= end_y:
                open_[0].append(str(left[x][0]))
                x, at_x = x + 1, end_x
            if end_y <= end_x:
                open_[1].append(str(right[y][0]))
                y, at_y = y + 1, end_y
            if end_x == end_y:
                groups[i].append("|".join(map(",".join, open_)))
                open_ = [[], []]
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links) == (
            len(left), len(right), len(groups[i]), len(links[i]))
        assert got[i].groups_sha256 == (hashlib.sha256(";".join(groups[i]).encode()).hexdigest() if left else "")
    assert not links[9] and links[2]
    count = collections.Counter(p for held in links.values() for p in set(held))
    for i, held in links.items():
        best = [count[p] == max(c for q, c in count.items() if q[0] == p[0]) for p in held]
        assert (got[i].n_best, got[i].count_sum) == (sum(best), sum(count[p] for p in held))
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert align_tokens(empty, *files).count() == 0


def _byte_alphabet():
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    extra = iter(range(256, 512))
    return [chr(i) if i in shown else chr(next(extra)) for i in range(256)]
