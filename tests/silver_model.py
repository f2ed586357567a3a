"""Expected silver tables computed by the Python model (shared by tests)."""

import unicodedata
from collections import defaultdict

from feed_tables import read_pandas_rows
import model


def blind(s):
    """Case- and accent-blind form of a name (close to the ICU comparison for these inputs)."""
    s = s.replace("ø", "o").replace("Ø", "O").replace("ł", "l").replace("Ł", "L")
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    return s.casefold()


class Expected:
    def __init__(self, folder):
        self.movies = model.current_movies(read_pandas_rows(folder, "movie_feed"))
        self.credits = model.current_credits(read_pandas_rows(folder, "credit_feed"))
        self.codes = {r["language_id"] for r in read_pandas_rows(folder, "language_codes")}
        self.merges = {(r["old_id"], r["new_id"]) for r in read_pandas_rows(folder, "company_merges")}
        self.movie_id = model.number(self.movies)

    def movie_infos(self):
        out = []
        status = {"Rumored": 0, "Released": 1, "Post Production": 2}
        for mid, m in self.movies.items():
            lang = "zh" if m["original_language"] == "cn" else m["original_language"]
            overview = m["overview"].strip(" ") if m["overview"] is not None else None
            out.append({
                "movie_id": self.movie_id[mid], "movie_id_old": mid, "title": m["title"],
                "release_date": m["release_date"], "runtime": m["runtime"] or None,
                "overview": overview or None, "tagline": m["tagline"] or None,
                "budget": m["budget"] or None, "revenue": m["revenue"] or None,
                "homepage": m["homepage"] or None,
                "original_language_id": lang if lang in self.codes else None,
                "original_title": m["original_title"], "prod_status_id": status.get(m["status"]),
            })
        return out

    def movie_ratings(self):
        return [{"movie_id": self.movie_id[mid], "popularity": m["popularity"],
                 "vote_average": None if m["vote_count"] == 0 else m["vote_average"],
                 "vote_count": m["vote_count"]} for mid, m in self.movies.items()]

    def id_name(self, field, trim=False, prefix=None):
        names, links = model.id_name_entities(self.movies, field, trim)
        ids = model.number(names)
        table = [{f"{prefix}_id": ids[s], f"{prefix}_id_old": s, f"{prefix}_name": n} for s, n in names.items()]
        bridge = [{"movie_id": self.movie_id[m], f"{prefix}_id": ids[s]} for m, s in links]
        return table, bridge

    def companies(self):
        chains = model.resolve_chains(self.merges)
        own, anyname, links = defaultdict(list), defaultdict(list), set()
        for mid, m in self.movies.items():
            for e in model.elements(m["production_companies"]):
                src = model.json_int(e.get("id"))
                if src is None:
                    continue
                final = chains[src][0] if src in chains else src
                name = model.text_of(e.get("name"))
                anyname.setdefault(final, [])
                if name is not None:
                    anyname[final].append(name)
                    if src == final:
                        own[final].append(name)
                links.add((mid, final))
        ids = model.number(anyname)
        table = [{"company_id": ids[c], "company_id_old": c,
                  "company_name": min(own[c]) if own.get(c) else (min(v) if v else None)}
                 for c, v in anyname.items()]
        bridge = [{"movie_id": self.movie_id[m], "company_id": ids[c]} for m, c in links]
        return table, bridge

    def countries(self):
        names, links = defaultdict(list), set()
        for mid, m in self.movies.items():
            for e in model.elements(m["production_countries"]):
                code = model.text_of(e.get("iso_3166_1"))
                if code is None:
                    continue
                names.setdefault(code, [])
                if e.get("name") is not None:
                    names[code].append(model.text_of(e.get("name")))
                links.add((mid, code))
        table = [{"country_id": c, "country_name": min(v) if v else None} for c, v in names.items()]
        return table, [{"movie_id": self.movie_id[m], "country_id": c} for m, c in links]

    def spoken(self):
        links = set()
        for mid, m in self.movies.items():
            for e in model.elements(m["spoken_languages"]):
                code = model.text_of(e.get("iso_639_1"))
                code = "zh" if code == "cn" else code
                if code in self.codes:
                    links.add((mid, code))
        return [{"movie_id": self.movie_id[m], "language_id": c} for m, c in links]

    def credit_elements(self, field):
        out = []
        for mid, c in self.credits.items():
            if mid not in self.movies:
                continue
            for e in model.elements(c[field]):
                pid = model.json_int(e.get("id"))
                if pid is None:
                    continue
                out.append((mid, pid, e))
        return out

    def people(self):
        cands = defaultdict(list)
        roles = defaultdict(set)
        for field in ["cast", "crew"]:
            for _, pid, e in self.credit_elements(field):
                g = model.json_int(e.get("gender"))
                g = g if g is not None and -2**31 <= g < 2**31 else None
                name = model.text_of(e.get("name"))
                cands[pid].append((name.strip(" ") if name is not None else None, g))
                roles[pid].add(field)
        ids = model.number(cands)
        out = []
        for pid, cs in cands.items():
            best = min(cs, key=lambda ng: (0 if ng[1] in (1, 2) else 1, ng[1] is None, ng[1] or 0,
                                           ng[0] is None, ng[0] or ""))
            role = 0 if len(roles[pid]) == 2 else (1 if "cast" in roles[pid] else 2)
            out.append({"people_id": ids[pid], "people_id_old": pid, "people_name": best[0],
                        "gender_id": best[1], "role_id": role})
        return out, ids

    def movie_cast(self):
        _, ids = self.people()
        groups = defaultdict(list)
        for mid, pid, e in self.credit_elements("cast"):
            ch = model.text_of(e.get("character"))
            if ch is None or ch.strip(" ") == "":
                ch = "no character name"
            groups[(mid, pid, blind(ch))].append(ch)
        return [{"movie_id": self.movie_id[m], "people_id": ids[p], "character_name": min(v)}
                for (m, p, _), v in groups.items()]

    def dictionary(self, key):
        groups = defaultdict(list)
        for _, _, e in self.credit_elements("crew"):
            v = model.text_of(e.get(key))
            if v is not None:
                groups[blind(v)].append(v)
        names = sorted(min(v) for v in groups.values())
        return [{f"{key}_id": i + 1, f"{key}_name": n} for i, n in enumerate(names)]
