"""Plain-Python graph searches used as the tests' reference."""

from __future__ import annotations

import collections


def adjacency(edges):
    out = collections.defaultdict(set)
    for to_id, from_id in edges:
        out[from_id].add(to_id)
    return out


def bfs(out, source):
    dist, frontier = {source: 0}, [source]
    while frontier:
        nxt = []
        for u in frontier:
            for v in out[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    return dist


def shortest_path(edges, source, target, max_hops):
    out = adjacency(edges)
    dist = bfs(out, source)
    if target not in dist or dist[target] > max_hops:
        return None
    preds = collections.defaultdict(set)
    for to_id, from_id in edges:
        preds[to_id].add(from_id)
    path, cur = [target], target
    for k in range(dist[target], 0, -1):
        cur = min(u for u in preds[cur] if dist.get(u) == k - 1)
        path.append(cur)
    return list(reversed(path))


def weak_components(edges):
    und = collections.defaultdict(set)
    verts = set()
    for a, b in edges:
        und[a].add(b)
        und[b].add(a)
        verts.update((a, b))
    comp = {}
    for v in sorted(verts):
        if v in comp:
            continue
        seen, stack = {v}, [v]
        while stack:
            u = stack.pop()
            for x in und[u] - seen:
                seen.add(x)
                stack.append(x)
        for x in seen:
            comp[x] = min(seen)
    return comp


def strong_components(edges):
    out = adjacency(edges)
    verts = {v for e in edges for v in e}
    reach = {v: set(bfs(out, v)) for v in verts}
    return {v: min(u for u in reach[v] if v in reach[u]) for v in verts}


def title_lookup(title_rows):
    best = {}
    for title, page_id in title_rows:
        best[title] = min(best.get(title, page_id), page_id)
    return best
