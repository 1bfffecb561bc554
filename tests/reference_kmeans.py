"""A small NumPy version of the deterministic k-means, to check the Spark one."""

from __future__ import annotations

import numpy as np


def _key(v):
    return (v is not None, v)


def first_distinct(points: np.ndarray, order_rows: list, k: int) -> list:
    idx = sorted(range(len(points)), key=lambda i: tuple(_key(v) for v in order_rows[i]))
    out, seen = [], set()
    for i in idx:
        p = tuple(points[i])
        if p not in seen:
            seen.add(p)
            out.append(p)
            if len(out) == k:
                break
    return out


def lloyd(points: np.ndarray, init: list, max_iter: int = 20):
    c = np.array(init, dtype=float)
    prev = None
    for _ in range(max_iter):
        a = ((points[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
        if prev is not None and (a == prev).all():
            break
        nc = c.copy()
        for j in range(len(c)):
            m = a == j
            if m.any():
                nc[j] = points[m].mean(0)
        c, prev = nc, a
    d = ((points[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    return c, d.argmin(1), np.sqrt(d.min(1))


def standardise(x: np.ndarray) -> np.ndarray:
    mu = x.mean(0)
    sd = x.std(0, ddof=1) if len(x) > 1 else np.zeros(x.shape[1])
    out = np.zeros_like(x)
    for j in range(x.shape[1]):
        if sd[j] > 0:
            out[:, j] = (x[:, j] - mu[j]) / sd[j]
    return out


def silhouette(points: np.ndarray, labels: np.ndarray):
    ks = sorted(set(labels.tolist()))
    if len(ks) < 2:
        return None
    d = ((points[:, None, :] - points[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(points)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in ks if c != labels[i])
        s.append(1 - a / b if a < b else (b / a - 1 if a > b else 0.0))
    return float(np.mean(s))
