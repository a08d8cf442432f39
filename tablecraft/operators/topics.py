"""Topics of documents, learned by expectation maximisation over packed blocks of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.operators.relational import hash_unit
from tablecraft.session import shuffles_removed, work_dir

#: Pairs of a document and a term that a block holds, unless one document has more.
PER_BLOCK = 4_000_000
#: Such pairs that a task weighs at a time.
PER_STEP = 500_000


@dataclass
class TopicModel:
    """``documents(doc, n, w0, w1, ...)`` and ``terms(term, w0, w1, ...)``: how many tokens
    of each belong to each topic. Both stay tables; ``totals`` is each topic's sum, ``n`` a
    document's tokens and ``likelihood`` the logarithm of the chance of all that was learned from."""

    documents: DataFrame
    terms: DataFrame
    totals: list[float]
    n_terms: int
    likelihood: float
    smooth_documents: float
    smooth_terms: float

    @property
    def weights(self) -> list[str]:
        return [f"w{k}" for k in range(len(self.totals))]

    def document_shares(self) -> list[Column]:
        """Each topic's share in a row of ``documents``."""
        whole = sum((F.col(w) for w in self.weights), F.lit(0.0)) + self.smooth_documents * len(self.totals)
        return [(F.col(w) + self.smooth_documents) / whole for w in self.weights]

    def term_shares(self) -> list[Column]:
        """The share of a row of ``terms`` in each topic."""
        return [(F.col(w) + self.smooth_terms) / (t + self.smooth_terms * self.n_terms) for w, t in zip(self.weights, self.totals)]

    def top_terms(self, n: int, shares: bool = False) -> DataFrame:
        """The ``n`` terms that weigh most in each topic: ``topic``, ``position`` from 1, ``term``, ``weight``.

        The weight is a number of tokens or, with ``shares``, the term's share in the topic.
        """
        weights = self.term_shares() if shares else map(F.col, self.weights)
        topics = F.array(*[F.struct(F.lit(k).alias("topic"), w.alias("weight")) for k, w in enumerate(weights)])
        order = Window.partitionBy("topic").orderBy(F.col("weight").desc(), "term")
        ranked = self.terms.select("term", F.inline(topics)).withColumn("position", F.row_number().over(order))
        return ranked.where(F.col("position") <= n).select("topic", "position", "term", "weight")

    def log_likelihood(self, cells: DataFrame) -> float:
        """The natural logarithm of the chance of all tokens of ``cells``, whose documents and terms the model knows."""
        docs = self.documents.select("doc", *[s.alias(f"d{k}") for k, s in enumerate(self.document_shares())])
        terms = self.terms.select("term", *[s.alias(f"t{k}") for k, s in enumerate(self.term_shares())])
        chance = sum((F.col(f"d{k}") * F.col(f"t{k}") for k in range(len(self.totals))), F.lit(0.0))
        return cells.join(docs, "doc").join(terms, "term").agg(F.sum(F.col("n") * F.log(chance))).first()[0] or 0.0


def _load(path: str) -> dict:
    """The only row of the table at ``path``."""
    store, place = fs.FileSystem.from_uri(path)
    table = pq.read_table(place, filesystem=store)
    return {name: table[name].combine_chunks()[0] for name in table.column_names}


def _numbers(value: pa.Scalar, kind: str) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _pack(batches: Iterator[pa.RecordBatch], per_block: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``doc``, ``start``, ``terms`` and ``counts`` as blocks of one row each."""
    part, held, size, made = TaskContext.get().partitionId(), [], 0, 0

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        terms = pc.list_flatten(rows["terms"]).combine_chunks().dictionary_encode()
        lengths, counts = pc.list_value_length(rows["terms"]).to_numpy(), pc.list_flatten(rows["counts"]).to_numpy()
        data = {
            "block": f"{part}-{made}", "docs": rows["doc"].to_pylist(), "start": rows["start"].to_numpy().astype("<i4").tobytes(), "lengths": lengths.astype("<i4").tobytes(),
            "at": terms.indices.to_numpy().astype("<i4").tobytes(), "counts": counts.astype("<i4").tobytes(), "terms": terms.dictionary.to_pylist(),
        }
        return pa.RecordBatch.from_pylist([data])

    for batch in batches:
        # Few rows at a time, as a document may be long.
        for i in range(0, batch.num_rows, 100):
            held.append(batch.slice(i, 100))
            size += pc.sum(pc.list_value_length(held[-1]["terms"])).as_py()
            if size >= per_block:
                yield block()
                held, size, made = [], 0, made + 1
    if size:
        yield block()


@dataclass
class _State:
    """Where a model being learned lies: blocks of documents, slices of terms, and a folder with the weights of both for each round."""

    folder: str
    k: int
    smooth_documents: float
    smooth_terms: float
    blocks: list[str]
    #: The number of terms in each slice.
    slices: dict[int, int]
    totals: list[float]
    round: int = 0

    def places(self, block: int, terms: pa.Scalar) -> pd.DataFrame:
        """The slice of each of a block's ``terms`` and its place there."""
        own, at = np.empty(len(terms), "<i4"), np.empty(len(terms), "<i4")
        for s in self.slices:
            found = pc.index_in(terms.values, _load(f"{self.folder}/terms/slice={s}")["terms"].values)
            here = found.is_valid().to_numpy(zero_copy_only=False)
            own[here], at[here] = s, found.drop_null().to_numpy()
        return pd.DataFrame({"block": [block], "own": [own.tobytes()], "at": [at.tobytes()]})

    def weights(self, name: int, size: int) -> np.ndarray:
        """The latest weights of a slice, or of block i under the name -1 - i: a row for each topic."""
        return _numbers(_load(f"{self.folder}/round-{self.round}/name={name}")["weights"], "<f4").reshape(self.k, size)

    def deal(self, block: int) -> tuple[np.ndarray, np.ndarray, float, np.ndarray, np.ndarray]:
        """Deal the tokens of a block to the topics by the weights of their documents and terms.

        Returns the new weights of the block's documents and terms, the logarithm
        of the chance of its tokens, and the slices and places of its terms.
        """
        data, where = (_load(f"{self.folder}/{kind}={block_name}") for kind, block_name in (("blocks/block", self.blocks[block]), ("places/block", block)))
        lengths, at, counts = (_numbers(data[c], "<i4") for c in ("lengths", "at", "counts"))
        own, place = (_numbers(where[c], "<i4") for c in ("own", "at"))
        doc = np.repeat(np.arange(len(lengths)), lengths)
        if self.round:
            docs, terms = self.weights(-1 - block, len(lengths)) + self.smooth_documents, np.empty((self.k, len(own)))
            docs /= docs.sum(axis=0)
            for s, size in self.slices.items():
                here = own == s
                terms[:, here] = self.weights(s, size)[:, place[here]]
            terms = (terms + self.smooth_terms) / (np.array(self.totals) + self.smooth_terms * sum(self.slices.values()))[:, None]
        else:
            # Each document starts with somewhat more of its tokens in a topic drawn for it.
            more = min(1.0, 1.5 / self.k)
            docs = np.where(_numbers(data["start"], "<i4") == np.arange(self.k)[:, None], more, (1 - more) / max(1, self.k - 1))
            terms = np.ones((self.k, len(own)))
        new_docs, new_terms, likelihood = np.zeros(docs.shape), np.zeros(terms.shape), 0.0
        for i in range(0, len(at), PER_STEP):
            d, t, n = doc[i : i + PER_STEP], at[i : i + PER_STEP], counts[i : i + PER_STEP]
            chances = [docs[j][d] * terms[j][t] for j in range(self.k)]
            whole = sum(chances)
            likelihood += float(n @ np.log(whole))
            each, first = n / whole, d[0]
            for j, chance in enumerate(chances):
                dealt = chance * each
                part = np.bincount(d - first, dealt)
                new_docs[j, first : first + len(part)] += part
                new_terms[j] += np.bincount(t, dealt, len(own))
        return new_docs, new_terms, likelihood, own, place

    def messages(self, block: int) -> Iterator[pd.DataFrame]:
        """The new weights of a block's documents, and its part in those of each slice."""
        docs, terms, _, own, place = self.deal(block)
        yield pd.DataFrame({"name": [-1 - block], "block": block, "places": None, "weights": [docs.astype("<f4").tobytes()], "totals": [docs.sum(axis=1)]})
        for s in self.slices:
            here = own == s
            yield pd.DataFrame({"name": [s], "block": block, "places": [place[here].tobytes()], "weights": [terms[:, here].astype("<f4").tobytes()], "totals": None})

    def added(self, rows: pd.DataFrame) -> pd.DataFrame:
        """All blocks' parts in the weights of one slice, added up."""
        name = int(rows["name"].iloc[0])
        if name < 0:
            return rows[["name", "weights", "totals"]]
        sums = np.zeros((self.k, self.slices[name]))
        for places, weights in rows.sort_values("block")[["places", "weights"]].itertuples(index=False):
            at = np.frombuffer(places, "<i4")
            sums[:, at] += np.frombuffer(weights, "<f4").reshape(self.k, len(at))
        return pd.DataFrame({"name": [name], "weights": [sums.astype("<f4").tobytes()], "totals": None})

    def rows(self, name: int) -> Iterator[pd.DataFrame]:
        """The weights of each document of a block, or of each term of a slice, by :meth:`weights`' names."""
        if name < 0:
            data = _load(f"{self.folder}/blocks/block={self.blocks[-1 - name]}")
            lengths = _numbers(data["lengths"], "<i4")
            own = np.repeat(np.arange(len(lengths)), lengths)
            keys = {"doc": data["docs"].values, "n": np.bincount(own, _numbers(data["counts"], "<i4"), len(lengths)).astype(np.int64)}
        else:
            keys = {"term": _load(f"{self.folder}/terms/slice={name}")["terms"].values}
        size = len(next(iter(keys.values())))
        weights = self.weights(name, size).astype(float)
        for i in range(0, size, 50_000):
            yield pd.DataFrame({c: v[i : i + 50_000] for c, v in keys.items()} | {f"w{j}": w[i : i + 50_000] for j, w in enumerate(weights)})


def _each(spark: SparkSession, names: list[int], use: Callable[[int], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """What ``use`` yields for each name, in a task of its own."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in frame["id"]:
                yield from use(names[i])

    return spark.range(0, len(names), 1, max(1, len(names))).mapInPandas(run, schema)


def _packed(cells: DataFrame, k: int, seed: int, smooth_documents: float, smooth_terms: float) -> _State:
    """``cells`` as files of packed blocks, and their terms in slices."""
    spark, folder = cells.sparkSession, work_dir(cells.sparkSession, "topic-model")
    pairs = F.sort_array(F.collect_list(F.struct("term", F.col("n").cast("int").alias("n")))).alias("pairs")
    docs = cells.where("doc is not null and term is not null").groupBy("doc").agg(pairs)
    rows = docs.select("doc", F.floor(hash_unit(["doc"], seed) * k).cast("int").alias("start"), F.col("pairs.term").alias("terms"), F.col("pairs.n").alias("counts"))
    schema = "block string, docs array<string>, start binary, lengths binary, at binary, counts binary, terms array<string>"
    per_block = PER_BLOCK
    rows.mapInArrow(lambda batches: _pack(batches, per_block), schema).write.partitionBy("block").parquet(f"{folder}/blocks")
    blocks = spark.read.schema(schema).parquet(f"{folder}/blocks")
    sizes = dict(map(tuple, blocks.select("block", F.size("terms")).collect()))
    # What all blocks add to a slice meets in one task.
    n = max(1, -(-sum(sizes.values()) // PER_BLOCK))
    terms = blocks.select(F.explode("terms").alias("term")).distinct().groupBy((F.crc32(F.col("term").cast("binary")) % n).cast("int").alias("slice"))
    terms.agg(F.sort_array(F.collect_list("term")).alias("terms")).write.partitionBy("slice").parquet(f"{folder}/terms")
    slices = dict(map(tuple, spark.read.schema("slice int, terms array<string>").parquet(f"{folder}/terms").select("slice", F.size("terms")).collect()))
    state = _State(folder, k, smooth_documents, smooth_terms, sorted(sizes), slices, [0.0] * k)

    def place(block: int) -> Iterator[pd.DataFrame]:
        yield state.places(block, _load(f"{folder}/blocks/block={state.blocks[block]}")["terms"])

    _each(spark, list(range(len(sizes))), place, "block int, own binary, at binary").write.partitionBy("block").parquet(f"{folder}/places")
    return state


def learn_topics(cells: DataFrame, k: int = 5, rounds: int = 20, seed: int = 7, smooth_documents: float = 1.0, smooth_terms: float = 1.0) -> TopicModel:
    """Latent Dirichlet allocation of ``cells(doc, term, n)`` by expectation maximisation.

    Every round deals the tokens of every cell to the topics by the weights of
    its document and its term, and adds them up for both. ``cells`` is read once
    and packed into blocks of whole documents in the checkpoint folder, so a
    round shuffles only the weights of each block's terms. The driver sees ``k``
    sums. The weights of a round are removed once the next ones are written, and
    so are its shuffle files.
    """
    with shuffles_removed(cells.sparkSession):
        return _learn(cells, k, rounds, seed, smooth_documents, smooth_terms)


def _learn(cells: DataFrame, k: int, rounds: int, seed: int, smooth_documents: float, smooth_terms: float) -> TopicModel:
    spark, state = cells.sparkSession, _packed(cells, k, seed, smooth_documents, smooth_terms)
    blocks = list(range(len(state.blocks)))

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return state.added(rows)

    parts = "name int, block int, places binary, weights binary, totals array<double>"
    for i in range(1, rounds + 2):
        folder, schema = f"{state.folder}/round-{i}", "name int, weights binary, totals array<double>"
        _each(spark, blocks, state.messages, parts).groupBy("name").applyInPandas(add, schema).write.partitionBy("name").parquet(folder)
        sums = spark.read.schema(schema).parquet(folder).where("name < 0").select("name", "totals").collect()
        if state.round:
            store, place = fs.FileSystem.from_uri(f"{state.folder}/round-{state.round}")
            store.delete_dir(place)
        state = replace(state, round=i, totals=np.sum([t for _, t in sorted(sums)], axis=0).tolist() if sums else [0.0] * k)

    def chance(block: int) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"chance": [state.deal(block)[2]]})

    likelihood = _each(spark, blocks, chance, "chance double").agg(F.sum("chance")).first()[0] or 0.0
    weights = ", ".join(f"w{j} double" for j in range(k))
    documents = _each(spark, [-1 - b for b in blocks], state.rows, f"doc string, n long, {weights}")
    terms = _each(spark, list(state.slices), state.rows, f"term string, {weights}")
    return TopicModel(documents, terms, state.totals, sum(state.slices.values()), likelihood, smooth_documents, smooth_terms)
