"""Finds secrets in texts: fixed patterns plus a conditional random field.

The patterns catch assignments to password-like names, cloud access keys and
long hexadecimal strings. A linear-chain conditional random field adds secrets
that no pattern names: it tags tokens as the beginning of a secret, its inside or
outside, from the token's shape, the words around it and what kind of file the
text is, and the best tag sequence is found by the Viterbi algorithm.

There, a token can be part of a secret if a credential word stands before it, or if it
has 8 or more characters and a digit, mixed case or an unusually long run of letters.
All others are outside by rule, so a text falls into short chains between them
that are tagged one by one, with the same result as tagging the whole text.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .tables import open_table

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

_IN_TOKEN = "A-Za-z0-9+/=_.~-"
_TOKEN = re.compile(rf"(?<![{_IN_TOKEN}])(?=[{_IN_TOKEN}]{{8}})(?=[{_IN_TOKEN}]*(?:[0-9]|[a-z][A-Z]|[A-Za-z]{{16}}))[{_IN_TOKEN}]+")
_WORD_BEFORE = re.compile(r"([A-Za-z]+)[^A-Za-z]*$")
_KNOWN_START = re.compile(r"AKIA|ASIA|AIza|eyJ|gh[oprsu]_|glpat-|sk[-_]|xox[abp]-")
_PLAIN_FORMS = {
    "number": re.compile(r"[-+]?[0-9.=/_~+-]+"),
    "uuid": re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),
    "file": re.compile(r".*\.[a-z]{2,5}[0-9]?"),
    "worded": re.compile(r"([A-Za-z]+|[0-9]+)([-_./=~+]+([A-Za-z]+|[0-9]+))*[-_./=~+]*"),
    "word_number": re.compile(r"[A-Za-z]+[0-9]{1,4}[-_./=~+]*"),
}
_NAMES = ("auth", "authorization", "bearer", "credential", "credentials", "key", "passphrase", "passwd", "password", "pwd", "secret", "token")
_NAMED = re.compile(rf"""(?ai)(?<![a-z])(?:{'|'.join(_NAMES)})["']?(?:\x20*[:=]\x20*|\x20is\x20|\x20)(?=["']?([{_IN_TOKEN}]{{6,}}))""")
#: Pairs of letters that words are mostly made of, and random letters are not.
_PAIRS = frozenset(
    "th he in er an re nd at on nt ha es st en ed to it ou ea hi is or ti as te et ng of al de se le sa si ar ve ra ld ur io ro li ri ic co me ne ll "
    "be ma us om ce ch el ho la ta ec ac il so no ca un pe tr em ss ot sh wa ee di op ge ai ns wi fo ul ut rs ly ow ay ke lo po pr mo ni am na ck ie "
    "id ad ir mi wo gh ev ag bl ct ab ty im su pa ig ep ov ex qu vi "
    "sc tz au ue eu zu ht ei ru um uf rz ux ie nz rb hr hn rt gs ks ja lt".split()
)

_OUT, _BEGIN, _IN = range(3)
_NEVER = -1e9
#: A run made of no more different characters than this is no secret to the model.
FILLER_CHARACTERS = 3



def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every pattern match; matches of one kind don't overlap."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _chains(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of possible tokens with only white space between them."""
    chain: list[tuple[int, int]] = []
    end = 0
    for span in sorted([m.span() for m in _TOKEN.finditer(text)] + [m.span(1) for m in _NAMED.finditer(text)]):
        if span[0] < end:
            continue
        if chain and not text[end : span[0]].isspace():
            yield chain
            chain = []
        chain.append(span)
        end = span[1]
    if chain:
        yield chain


def _file_features(text: str) -> list[str]:
    signs = sum(text.count(c) for c in "={};")
    return ["file:code" if signs * 60 > len(text) else "file:prose"]


def _features(text: str, start: int, end: int, file: list[str]) -> list[str]:
    token = text[start:end]
    letters = re.sub(r"[^A-Za-z0-9]", "", token)
    switches = len(re.findall(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]", letters))
    case = ("l" if re.search("[a-z]", letters) else "") + ("U" if re.search("[A-Z]", letters) else "")
    before, after = text[max(0, start - 24) : start], text[end : end + 1]
    word = _WORD_BEFORE.search(before)
    named = word is not None and word[1].lower() in _NAMES
    pairs = [p.lower() for p in re.findall("(?=([A-Za-z][a-z]|[A-Z]{2}))", token)]
    wordlike = f"{4 * sum(p in _PAIRS for p in pairs) // max(1, len(pairs))}:{any(c.isdigit() for c in token)}"
    out = [
        "any",
        f"length:{min(len(token), 64).bit_length()}:{len(token) >= 20}",
        f"case:{case}",
        f"switches:{min(switches, 12) // 3}",
        f"named:{named}",
        f"wordlike:{wordlike}",
        f"wordlike:{wordlike}:{named}",
        f"part:{min(len(letters) // (switches + 1), 8)}:{wordlike}",
        f"name:{token.lower() in _NAMES}",
        f"before:{re.sub('[A-Za-z0-9]', 'w', before[-1:]).strip() or 'space'}",
        f"after:{re.sub('[A-Za-z0-9]', 'w', after).strip() or 'space'}",
        f"assigned:{re.search(r'[:=] *.?$', before) is not None}:{named}",
        f"switches:{min(switches, 12) // 3}:{named}",
        *(f"form:{k}" for k, p in _PLAIN_FORMS.items() if p.fullmatch(token)),
        *(f"{f}:{named}" for f in file),
    ]
    if _KNOWN_START.match(token):
        out.append("known_start")
    return out


@dataclass
class Tagger:
    """A linear-chain conditional random field over the tags out, begin and in."""

    weights: dict[str, np.ndarray]
    moves: np.ndarray
    """Scores of going from one tag to the next; a secret can't go on where none began."""

    def _scores(self, chain: list[list[str]]) -> np.ndarray:
        none = np.zeros(3)
        scores = np.array([sum((self.weights.get(f, none) for f in features), none) for features in chain])
        scores[0, _IN] = _NEVER
        return scores

    def tags(self, chain: list[list[str]]) -> list[int]:
        """The most likely tags (Viterbi)."""
        scores = self._scores(chain)
        best, back = scores[0], []
        for s in scores[1:]:
            through = best[:, None] + self.moves
            back.append(through.argmax(axis=0))
            best = through.max(axis=0) + s
        tags = [int(best.argmax())]
        for b in reversed(back):
            tags.append(int(b[tags[-1]]))
        return tags[::-1]

    def secrets(self, text: str) -> list[tuple[int, int]]:
        """Start and end of every secret that the tags tell; runs of a few characters, such as fillers, hide nothing."""
        found: list[tuple[int, int]] = []
        file = None
        for chain in _chains(text):
            file = file or _file_features(text)
            for (start, end), tag in zip(chain, self.tags([_features(text, *span, file) for span in chain])):
                if tag == _BEGIN:
                    found.append((start, end))
                elif tag == _IN:
                    found[-1] = (found[-1][0], end)
        return [(start, end) for start, end in found if len(set(text[start:end])) > FILLER_CHARACTERS]


def train(examples: list[tuple[str, list[tuple[int, int]]]], passes: int = 6, rate: float = 0.3, decay: float = 1e-4) -> Tagger:
    """Fit weights to texts with known secrets by gradient steps on the likelihood of their tags."""
    moves = np.zeros((3, 3))
    moves[_OUT, _IN] = _NEVER
    tagger, squares, move_squares = Tagger({}, moves), {}, np.full((3, 3), 1e-6)
    data = []
    for text, secrets in examples:
        file = _file_features(text)
        for chain in _chains(text):
            tags = [next((_BEGIN if s <= a < s + 1 or a == s else _IN for s, e in secrets if s <= a < e), _OUT) for a, _ in chain]
            data.append(([_features(text, *span, file) for span in chain], tags))
    order = random.Random(1)
    for _ in range(passes):
        order.shuffle(data)
        for chain, tags in data:
            scores = tagger._scores(chain)
            n = len(chain)
            ahead, behind = np.zeros((n, 3)), np.zeros((n, 3))
            ahead[0] = scores[0]
            for i in range(1, n):
                ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, None] + tagger.moves, axis=0) + scores[i]
            for i in range(n - 2, -1, -1):
                behind[i] = np.logaddexp.reduce(tagger.moves + (scores[i + 1] + behind[i + 1]), axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            for i, features in enumerate(chain):
                step = -np.exp(ahead[i] + behind[i] - total)
                step[tags[i]] += 1
                for f in features:
                    w = tagger.weights.setdefault(f, np.zeros(3))
                    g = step - decay * w
                    q = squares.setdefault(f, np.full(3, 1e-6))
                    q += g * g
                    w += rate * g / np.sqrt(q)
                if i:
                    g = -np.exp(ahead[i - 1][:, None] + tagger.moves + scores[i] + behind[i] - total)
                    g[tags[i - 1], tags[i]] += 1
                    move_squares += g * g
                    tagger.moves += rate * g / np.sqrt(move_squares)
                    tagger.moves[_OUT, _IN] = _NEVER
    return tagger


def labelled_texts(n: int = 2500, seed: int = 7) -> list[tuple[str, list[tuple[int, int]]]]:
    """Made-up texts with made-up secrets, and many with harmless numbers, names and addresses instead."""
    r = random.Random(seed)
    pick = lambda letters, a, b=None: "".join(r.choices(letters, k=r.randint(a, b or a)))
    mixed, low, up = string.ascii_letters + string.digits, string.ascii_lowercase, string.ascii_uppercase
    words = (
        "the of and to in is that for it with as on be at by this have from or one had not but what all were when we there can an your which their said if "
        "will each about how up out them then she many some these would other into has more two like him see time could make than first been its now people "
        "water called number required expired invalid missing changed features garden system header between important different following available "
        "information development management responsibilities internationalization user name value string request response service client factory handler "
        "schutz versicherung gesellschaft geschwindigkeit zwischen wirtschaft zeitschrift auszeichnung verschiedene zurzeit heit schau bezug "
        "heureux beaucoup lesquelles aujourd travailleur mieux eux desarrollo ciudad jueves izquierda conocimiento ejemplo"
    ).split()
    word = lambda: r.choice(words)

    def secret() -> str:
        return r.choice([
            lambda: pick(mixed, 20, 48), lambda: pick(mixed + "+/", 32, 64) + "=", lambda: pick(low + string.digits, 24, 40),
            lambda: r.choice(["ghp_", "gho_", "sk-", "sk_live_", "glpat-", "xoxb-", "AIza"]) + pick(mixed, 24, 40),
            lambda: pick(string.ascii_letters, 16, 40), lambda: pick(low, 16, 32),
            lambda: f"eyJ{pick(mixed, 20, 30)}.eyJ{pick(mixed, 20, 40)}.{pick(mixed + '_-', 30, 43)}",
        ])()

    def harmless() -> str:
        return r.choice([
            lambda: pick(string.digits, 8, 19), lambda: f"+{pick(string.digits, 2)}-{pick(string.digits, 3)}-{pick(string.digits, 7)}",
            lambda: f"{word()}.{pick(string.digits, 1, 3)}@mail{pick(string.digits, 1)}.example.com", lambda: f"https://{word()}.example.org/{word()}/{pick(string.digits, 2, 6)}.html",
            lambda: f"20{pick(string.digits, 2)}-0{r.randint(1, 9)}-1{r.randint(0, 9)}", lambda: f"v{r.randint(1, 9)}.{r.randint(0, 20)}.{r.randint(0, 9)}-beta{r.randint(1, 9)}",
            lambda: ".".join(str(r.randint(0, 255)) for _ in range(4)), lambda: f"{word()}_{word()}{r.randint(1, 99)}.txt",
            lambda: "-".join(pick("0123456789abcdef", k) for k in (8, 4, 4, 4, 12)), lambda: f"{pick(up, 2, 4)}-{pick(string.digits, 4, 9)}",
            lambda: f"{word()}{word()}{r.randint(1, 2030)}", lambda: f"{word()}.{r.randint(1, 99)}{word()}", lambda: f"{r.randint(1, 99)}{word()}{word()}",
            lambda: word() + "".join(word().capitalize() for _ in range(r.randint(1, 4))), lambda: "".join(word() for _ in range(r.randint(2, 5))),
        ])()

    out = []
    for _ in range(n):
        text, spans = " ".join(word() for _ in range(r.randint(0, 12))), []
        for _ in range(r.randint(1, 3)):
            kind = r.random()
            if kind < 0.3:
                name = r.choice(_NAMES)
                text += " " + r.choice([f"{name.upper()} = '", f"{name}: ", f"{name} ", f'"{name}": "', f"{name} is "])
                spans.append(len(text))
                text += secret()
                spans[-1] = (spans[-1], len(text))
                text += r.choice(["", "'", '"', ";", " "])
            elif kind < 0.38:
                lines = [pick(mixed + "+/", 64) for _ in range(r.randint(2, 5))]
                text += "\n-----BEGIN PRIVATE KEY-----\n"
                spans.append((len(text), len(text) + 65 * len(lines) - 1))
                text += "\n".join(lines) + "\n-----END PRIVATE KEY-----\n"
            elif kind < 0.45:
                text += " "
                spans.append(len(text))
                text += r.choice(["ghp_", "sk_live_", "glpat-", "xoxb-"]) + pick(mixed, 30, 40)
                spans[-1] = (spans[-1], len(text))
            elif kind < 0.6:
                text += f" {r.choice(_NAMES)}{r.choice([' ', ' is ', ': '])}{r.choice([*words, *_NAMES])}"
            else:
                text += " " + r.choice(["", "", "the key ", "id ", "see "]) + harmless()
            text += " " + " ".join(word() for _ in range(r.randint(0, 8))) + r.choice(["", ".", ";", "\n"])
        out.append((text, spans))
    return out


def all_spans(text: str, tagger: Tagger) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The pattern spans, and those together with the tagger's where no pattern matched."""
    base = pattern_spans(text)
    more = [(s, 3, e) for s, e in tagger.secrets(text) if not any(a < e and s < b for a, _, b in base)]
    return base, sorted(base + more)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, its number of matches by pattern, and all spans in code points.

    ``base_sha256`` is a checksum of the pattern spans alone. A null or empty
    text has no spans. Repeated rows are each searched. Other columns are ignored.
    """
    tagger = train(labelled_texts())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums, spans = [], [], []
            for text in batch.column(1).fill_null("").to_pylist():
                base, found = all_spans(text, tagger)
                counts.append([sum(k == kind for _, k, _ in base) for kind in range(3)])
                sums.append(hashlib.sha256(_listed(base).encode()).hexdigest())
                spans.append(_listed(found))
            numbers = np.array(counts, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *(pa.array(numbers[:, k].copy()) for k in range(3)), pa.array(sums, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def without_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by ``mask``, and ``n_chars``, if there, set to match."""
    tagger, names = train(labelled_texts()), docs.columns

    def redact(text: str | None) -> str | None:
        at, parts = 0, []
        for start, _, end in all_spans(text, tagger)[1] if text else ():
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return text if not parts else "".join(parts) + text[at:]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [redact(t) for t in batch.column("text").to_pylist()]
            columns = {n: batch.column(n) for n in names} | {"text": pa.array(texts, batch.schema.field("text").type)}
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts], batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(open_table(spark, folder, "documents"))
