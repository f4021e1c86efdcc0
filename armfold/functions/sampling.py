"""Reproducible Beta samples as a built-in column expression.

A seeded ``rand()`` depends on how rows are partitioned, so a batch run, a
stream and a re-run would disagree.  The randomness here is derived from the
row's identity instead: uniforms come from MD5 digests of a key, so a score
depends only on (seed, issue, label, n) and is the same in any engine that has
MD5 and IEEE doubles.

Gamma variates use Marsaglia and Tsang, "A simple method for generating gamma
variables", ACM TOMS 26(3), 2000, valid for shape >= 1 (the fold's floor keeps
every weight at 1 or more after the first event).  Each attempt consumes one
digest: three groups of 10 hex digits give three uniforms in (0, 1).  There are
up to eight attempts; an attempt is accepted with probability above 0.95.
The rare row that none accepts is finished exactly: its shape is a whole number,
and the sum of that many exponential variates has the same law.  A Beta(a, b)
draw is Ga / (Ga + Gb).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

DEFAULT_SEED = 42
ATTEMPTS = 8
_TWO_POW_40 = float(2 ** 40)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _uniform_sql(digest: str, j: int) -> str:
    """SQL for the j-th of three uniforms in (0, 1) of a 32-hex-digit digest column."""
    return (f"((CAST(conv(substring({digest}, {1 + 10 * j}, 10), 16, 10) AS BIGINT) + 0.5D)"
            f" / {_TWO_POW_40!r}D)")


def _normal_sql(digest: str) -> str:
    u0, u1 = (_uniform_sql(digest, j) for j in range(2))
    return f"sqrt(-2.0D * ln({u0})) * cos({2.0 * math.pi!r}D * {u1})"


def _cube_sql(d: str, z: str) -> str:
    return f"pow(1.0D + (1.0D / sqrt(9.0D * {d})) * {z}, 3.0D)"


def _accepted_sql(d: str, z: str, v: str, log_u: str) -> str:
    """SQL for the attempt's draw if it is accepted, else null."""
    return (f"CASE WHEN {v} > 0.0D AND {log_u} < 0.5D * {z} * {z} + {d} - {d} * {v} + {d} * ln({v})"
            f" THEN {d} * {v} END")


def _later_attempts_sql(key: str, tag: str, d: str, attempts: int) -> str:
    """SQL for the draw of the first accepted attempt after attempt 0, else null."""
    digests = f"array(md5(concat({key}, ':{tag}:', CAST(i AS STRING))))"
    normals = f"transform({digests}, h -> named_struct('z', {_normal_sql('h')}, 'l', ln({_uniform_sql('h', 2)})))"
    cubes = f"transform({normals}, x -> named_struct('z', x.z, 'l', x.l, 'v', {_cube_sql(d, 'x.z')}))"
    draw = f"transform({cubes}, x -> {_accepted_sql(d, 'x.z', 'x.v', 'x.l')})[0]"
    return f"aggregate(sequence(1, {attempts - 1}), CAST(NULL AS DOUBLE), (g, i) -> CASE WHEN g IS NULL THEN {draw} ELSE g END)"


def with_gamma_samples(df: DataFrame, specs: list[tuple[str, str, str]], key: str,
                       attempts: int = ATTEMPTS) -> DataFrame:
    """Add one Gamma(shape, 1) draw (shape >= 1) per ``(shape_col, tag, out_col)``,
    each fixed by the ``key`` column and its tag.

    The first attempt, which settles nearly every row, is a chain of projections: digest,
    normal variate, its cube, and the test.  Each step is used several times by the next and so
    is computed once, and the generated code stays small enough for the JVM to compile.  The few
    rows left go through the other attempts in one array function.
    """
    base = [_q(c) for c in df.columns]
    names = [(f"`_{out}_d`", f"`_{out}_h`", f"`_{out}_z`", f"`_{out}_l`", f"`_{out}_v`", f"`_{out}_g`") for *_, out in specs]
    df = df.selectExpr(*base, *[column for (shape, tag, _), (d, h, *_) in zip(specs, names) for column in (
        f"CAST({_q(shape)} AS DOUBLE) - 1.0D / 3.0D AS {d}", f"md5(concat({_q(key)}, ':{tag}:0')) AS {h}")])
    df = df.selectExpr(*base, *[column for d, h, z, log_u, *_ in names for column in (
        d, f"{_normal_sql(h)} AS {z}", f"ln({_uniform_sql(h, 2)}) AS {log_u}")])
    df = df.selectExpr(*base, *[column for d, _, z, log_u, v, _ in names for column in (d, z, log_u, f"{_cube_sql(d, z)} AS {v}")])
    df = df.selectExpr(*base, *[column for d, _, z, log_u, v, g in names for column in (
        d, f"{_accepted_sql(d, z, v, log_u)} AS {g}")])
    final = list(base)
    for (shape, tag, out), (d, *_, g) in zip(specs, names):
        uniform = _uniform_sql(f"md5(concat({_q(key)}, ':{tag}:sum:', CAST(i AS STRING)))", 0)
        exact = f"aggregate(sequence(1L, CAST({_q(shape)} AS BIGINT)), 0.0D, (total, i) -> total - ln({uniform}))"
        rest = f"coalesce({_later_attempts_sql(_q(key), tag, d, attempts)}, {exact})" if attempts > 1 else exact
        final.append(f"CASE WHEN {g} IS NOT NULL OR {_q(key)} IS NULL THEN {g} ELSE {rest} END AS {_q(out)}")
    return df.selectExpr(*final)


def with_beta_sample(df: DataFrame, alpha: str, beta: str, key: str, out: str,
                     attempts: int = ATTEMPTS) -> DataFrame:
    """Add column ``out``: one Beta(alpha, beta) draw (both >= 1) fixed by ``key``."""
    ga, gb = f"_{out}_ga", f"_{out}_gb"
    base = [_q(c) for c in df.columns]
    df = with_gamma_samples(df, [(alpha, "a", ga), (beta, "b", gb)], key, attempts)
    return df.selectExpr(*base, f"{_q(ga)} / ({_q(ga)} + {_q(gb)}) AS {_q(out)}")


def with_thompson_score(df: DataFrame, seed: int = DEFAULT_SEED, out: str = "score") -> DataFrame:
    """Add ``score`` to arm versions (issue, label, n, alpha, beta).

    0.0 for an arm's first event; otherwise a Beta(alpha, beta) sample that
    depends only on (seed, issue, label, n).  Rows with n = 1 skip the digests.
    """
    key = "_score_key"
    base = [_q(c) for c in df.columns]
    df = df.selectExpr(*base, f"CASE WHEN n >= 2 THEN concat('{int(seed)}:', md5(issue), md5(label),"
                              f" ':', CAST(n AS STRING)) END AS {key}")
    df = with_beta_sample(df, "alpha", "beta", key, "_score")
    return df.selectExpr(*base, f"CASE WHEN n >= 2 THEN _score ELSE 0.0D END AS {_q(out)}")
