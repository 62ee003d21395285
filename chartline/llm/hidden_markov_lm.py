"""Score texts with a hidden Markov language model trained on the corpus.

A text is a sequence of words and an end mark.  A latent state (a language or
a kind of text) moves from word to word and emits a class of words, those with
the same ending; the class then gives the word by its count in the corpus:

    P(text) = sum over states of P(states) * P(classes | states) * prod P(word | class)

The last factor does not depend on the states, so the latent part has a fixed
number of parameters, while word counts grow with the corpus and stay
distributed.  Baum-Welch training adds up expected counts over all blocks of
text.  Scoring runs the scaled forward recursion over whole texts.

As in counting models with one entry for unknown words, words that training
never saw count as one event within their class.
"""

import zlib
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.llm.byte_bpe import pack, unpack
from chartline.llm.similar_sets import word_hashes, word_endings
from chartline.session import cut_lineage, new_workdir, read_table

STATES = 4
CLASSES = 1024  # the last one holds the end mark
STRETCH = 64
END = np.uint64(0x1234567890ABCDEF)
BLOCK_CHARS = 8_000_000


def _blocks(batches, id_type, packets: int):
    """One row per block of texts, and one row per packet of its distinct words with their training counts."""
    from pyspark import TaskContext

    names = ["packet", "block", "doc_ids", "held_out", "sizes", "codes", "classes", "words", "counts"]
    kinds = [pa.int32(), pa.string(), pa.list_(id_type), pa.list_(pa.bool_()), *[pa.binary()] * 5]
    task, made = TaskContext.get().partitionId(), count()

    def rows(ids, held, words, classes):
        block = f"{task}-{next(made)}"
        sizes = [len(w) for w in words]
        distinct, at, codes = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
        of_word = np.concatenate(classes)[at]
        seen = np.bincount(codes[np.repeat(~np.array(held), sizes)], minlength=len(distinct))
        order = np.argsort(-np.bincount(codes), kind="stable")  # frequent words get small numbers
        code_of = np.empty(len(order), np.uint32)
        code_of[order] = np.arange(len(order), dtype=np.uint32)
        distinct, of_word, seen = distinct[order], of_word[order], seen[order]
        out = [[zlib.crc32(block.encode()) % packets, block, ids, held, pack(sizes), pack(code_of[codes]), pack(of_word), None, None]]
        packet = (distinct % np.uint64(packets)).astype(np.int64)
        by_packet = np.argsort(packet, kind="stable")
        for part in np.split(by_packet, np.flatnonzero(np.diff(packet[by_packet])) + 1):
            out.append(
                [int(packet[part[0]]), block, None, None, None, pack(part), pack(of_word[part]), distinct[part].tobytes(), pack(seen[part])]
            )
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    ids, held, words, classes, chars = [], [], [], [], 0
    for batch in batches:
        for doc_id, out, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "held_out", "text"))):
            if ids and chars + len(text or "") > BLOCK_CHARS:
                yield rows(ids, held, words, classes)
                ids, held, words, classes, chars = [], [], [], [], 0
            ids.append(doc_id)
            held.append(bool(out))
            words.append(np.append(word_hashes(text), END))
            classes.append(np.append(word_endings(text) % np.uint64(CLASSES - 1), np.uint64(CLASSES - 1)).astype(np.int64))
            chars += len(text or "")
    if ids:
        yield rows(ids, held, words, classes)


def _count_words(packets: pa.Table) -> pa.Table:
    """Total each word's training count over all blocks, and send it back to every block that has the word."""
    columns = {c: packets.column(c).to_pylist() for c in ("block", "codes", "classes", "words", "counts")}
    words = [np.frombuffer(w, np.uint64) for w in columns["words"]]
    distinct, at, codes = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
    totals = np.bincount(codes, np.concatenate([unpack(c) for c in columns["counts"]])).astype(np.int64)
    of_word = np.concatenate([unpack(c) for c in columns["classes"]])[at]
    ends = np.cumsum([len(w) for w in words])
    answers = [pack(t) for t in np.split(totals[codes], ends[:-1])]
    known = totals > 0

    def by_class(values, mask):
        return np.bincount(of_word[mask], values[mask], minlength=CLASSES).astype(np.int64).tolist()

    ones = np.ones(len(totals), np.int64)
    stats = [by_class(totals, known), by_class(ones, known), by_class(ones, totals == 1)]
    n = len(answers)
    return pa.table(
        {
            "block": [*columns["block"], None],
            "codes": pa.array([*columns["codes"], None], pa.binary()),
            "totals": pa.array([*answers, None], pa.binary()),
            **{name: pa.array([*[None] * n, s], pa.list_(pa.int64())) for name, s in zip(("tokens", "types", "once"), stats)},
        }
    )


def _stretches(classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The texts' classes in rows of STRETCH, each text starting a row, with -1 after its end."""
    rows = -(-sizes // STRETCH)
    start = np.cumsum(rows * STRETCH) - rows * STRETCH
    out = np.full(int(rows.sum()) * STRETCH, -1, np.int64)
    ends = np.cumsum(sizes)
    out[np.arange(len(classes)) + np.repeat(start - (ends - sizes), sizes)] = classes
    return out.reshape(-1, STRETCH)


def log_likelihood(classes: np.ndarray, sizes: np.ndarray, start, move, emit) -> np.ndarray:
    """Natural log of the probability of each text's class sequence.

    The forward recursion is a product of matrices, one a word.  Products over
    stretches are computed side by side and then applied in order.
    """
    rows = _stretches(classes, sizes)
    k = len(start)
    emissions = np.vstack([emit.T, np.ones(k)])  # row -1 stands for no word
    product = np.broadcast_to(np.eye(k), (len(rows), k, k)).copy()
    scale = np.zeros(len(rows))
    for t in range(STRETCH):
        word = rows[:, t]
        live = word >= 0
        step = (product.reshape(-1, k) @ move).reshape(-1, k, k) * emissions[word][:, None, :]
        size = step.sum(axis=(1, 2))
        product[live] = step[live] / size[live, None, None]
        scale[live] += np.log(size[live])
    counts = -(-sizes // STRETCH)
    first = np.cumsum(counts) - counts
    state, total = np.tile(start, (len(sizes), 1)), np.zeros(len(sizes))
    for i in range(int(counts.max(initial=0))):
        live = np.flatnonzero(counts > i)
        row = first[live] + i
        after = np.einsum("nk,nkj->nj", state[live], product[row])
        size = after.sum(axis=1)
        state[live] = after / size[:, None]
        total[live] += np.log(size) + scale[row]
    return total


def expected_counts(rows: np.ndarray, start, move, emit) -> tuple:
    """Baum-Welch: expected starts, moves and emissions over stretches of classes."""
    k = len(start)
    emissions = np.vstack([emit.T, np.ones(k)])
    starts, moves, emitted = np.zeros(k), np.zeros((k, k)), np.zeros((k, CLASSES))
    for part in np.array_split(rows, max(1, len(rows) // 4096)):
        live = part >= 0
        forward = np.empty((STRETCH + 1, len(part), k))
        forward[0] = start
        size = np.ones((STRETCH, len(part)))
        for t in range(STRETCH):
            after = (forward[t] @ move) * emissions[part[:, t]]
            size[t] = np.where(live[:, t], after.sum(axis=1), 1.0)
            forward[t + 1] = np.where(live[:, t, None], after / size[t][:, None], forward[t])
        backward = np.ones((len(part), k))
        for t in range(STRETCH - 1, -1, -1):
            weight = np.where(live[:, t, None], forward[t + 1] * backward, 0.0)
            word = np.where(live[:, t], part[:, t], 0)
            for s in range(k):
                emitted[s] += np.bincount(word, weight[:, s], minlength=CLASSES)
            ahead = np.where(live[:, t, None], emissions[part[:, t]] * backward / size[t][:, None], 0.0)
            moves += move * (forward[t].T @ ahead)
            backward = np.where(live[:, t, None], ahead @ move.T, backward)
        starts += (start * backward).sum(axis=0)
    return starts, moves, emitted


def _training_rows(codes, classes, sizes, held) -> np.ndarray:
    of_code, sizes = unpack(classes).astype(np.int64), unpack(sizes).astype(np.int64)
    trained = ~np.array(held, bool)
    return _stretches(of_code[unpack(codes)][np.repeat(trained, sizes)], sizes[trained])


def train_states(blocks: DataFrame, rounds: int, states: int = STATES) -> tuple:
    """Start, move and emission probabilities, from Baum-Welch rounds over all training texts."""
    random = np.random.default_rng(7)
    start, move = np.full(states, 1 / states), np.full((states, states), 0.02 / max(1, states - 1))
    np.fill_diagonal(move, 0.98)
    emit = random.random((states, CLASSES)) + 0.5
    emit /= emit.sum(axis=1, keepdims=True)
    shape = states + states * states + states * CLASSES
    for _ in range(rounds):
        model = (start, move, emit)

        def count_states(batches, model=model):
            total = np.zeros(shape)
            for batch in batches:
                for codes, classes, sizes, held in zip(*(batch.column(c).to_pylist() for c in ("codes", "classes", "sizes", "held_out"))):
                    rows = _training_rows(codes, classes, sizes, held)
                    if len(rows):
                        total += np.concatenate([x.ravel() for x in expected_counts(rows, *model)])
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["place", "value"])

        sums = blocks.mapInArrow(count_states, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
        total = np.zeros(shape)
        for r in sums.collect():  # as many as the model has parameters
            total[r["place"]] = r["value"]
        starts, moves, emitted = np.split(total, [states, states + states * states])
        start = (starts + 1e-3) / (starts + 1e-3).sum()
        move = moves.reshape(states, states) + 1e-3
        move /= move.sum(axis=1, keepdims=True)
        emit = emitted.reshape(states, CLASSES) + 1e-2
        emit /= emit.sum(axis=1, keepdims=True)
    return start, move, emit


def score_documents(docs: DataFrame, rounds: int = 8) -> DataFrame:
    """Train on the rows that are not held out and score all.

    Needs ``doc_id``, ``text`` and ``held_out``.  Returns per input row:
    ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (log10 of the
    smoothed word frequencies) and ``score`` (log10 of the model's
    probability).  Null and empty texts consist of the end alone; a null
    ``held_out`` counts as false; repeated rows are counted and scored each;
    with nothing to train on every word is unknown; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    packets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    id_field = docs.schema["doc_id"].dataType
    id_type = id_field.simpleString()

    def blocks_of(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        yield from _blocks(batches, to_arrow_type(id_field), packets)

    folder = new_workdir(spark, "word-blocks")
    schema = (
        f"packet int, block string, doc_ids array<{id_type}>, held_out array<boolean>, "
        "sizes binary, codes binary, classes binary, words binary, counts binary"
    )
    docs.select("doc_id", "text", "held_out").mapInArrow(blocks_of, schema).write.option("compression", "none").parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)
    blocks = stored.where("sizes is not null")
    answers = cut_lineage(
        stored.where("sizes is null")
        .groupBy("packet")
        .applyInArrow(
            _count_words,
            "block string, codes binary, totals binary, tokens array<long>, types array<long>, once array<long>",
        )
    )
    by_class = answers.where("block is null").select(F.posexplode(F.arrays_zip("tokens", "types", "once")).alias("class", "n"))
    sums = by_class.groupBy("class").agg(*[F.sum(F.col("n")[c]).alias(c) for c in ("tokens", "types", "once")])
    tokens, types, once = np.zeros((3, CLASSES))
    for r in sums.collect():  # one row per word class
        tokens[r["class"]], types[r["class"]], once[r["class"]] = r["tokens"], r["types"], r["once"]
    model = train_states(blocks.select("codes", "classes", "sizes", "held_out"), rounds)
    unseen = (once + 0.5) / (tokens + 1.0)  # share of words that training never saw, by class
    log_seen, log_unseen = np.log10((1 - unseen) / np.maximum(tokens, 1)), np.log10(unseen)
    all_tokens, all_types = int(tokens.sum()), int(types.sum())
    log_base = np.log10(all_tokens + all_types + 1.0)

    def score(rows: pa.Table) -> pa.Table:
        is_block = rows.column("sizes").is_valid()
        block, replies = rows.filter(is_block), rows.filter(pc.invert(is_block))
        sizes, codes, classes = (unpack(block.column(c)[0].as_py()).astype(np.int64) for c in ("sizes", "codes", "classes"))
        totals = np.zeros(len(classes))
        for at, reply in zip(replies.column("codes").to_pylist(), replies.column("totals").to_pylist()):
            totals[unpack(at)] = unpack(reply)
        word = np.where(totals > 0, np.log10(np.maximum(totals, 1)) + log_seen[classes], log_unseen[classes])
        first = np.cumsum(sizes) - sizes
        latent = log_likelihood(classes[codes], sizes, *model) / np.log(10)
        return pa.table(
            {
                "doc_id": block.column("doc_ids").combine_chunks().flatten(),
                "held_out": block.column("held_out").combine_chunks().flatten(),
                "n_tokens": sizes,
                "n_known": np.add.reduceat((totals > 0).astype(np.int64)[codes], first),
                "train_tokens": np.full(len(sizes), all_tokens),
                "base_score": np.add.reduceat(np.log10(totals + 1)[codes], first) - sizes * log_base,
                "score": np.add.reduceat(word[codes], first) + latent,
            }
        )

    columns = ["block", "doc_ids", "held_out", "sizes", "codes", "classes"]
    replies = answers.where("block is not null").select("block", "codes", "totals")
    return (
        blocks.select(*columns).unionByName(replies, allowMissingColumns=True)
        .groupBy("block")
        .applyInArrow(
            score,
            f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; one in seven is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(docs.select("doc_id", "text", held_out.alias("held_out")))
