-- affinity_ndcg: independent SQL statement of the query's result over the raw tables.
WITH r AS (SELECT *, CASE WHEN upper(trim(source_mbti)) IN ('ENFJ','ENFP','ENTJ','ENTP','ESFJ','ESFP','ESTJ','ESTP','INFJ','INFP','INTJ','INTP','ISFJ','ISFP','ISTJ','ISTP') THEN upper(trim(source_mbti)) END AS source, CASE WHEN upper(trim(target_mbti)) IN ('ENFJ','ENFP','ENTJ','ENTP','ESFJ','ESFP','ESTJ','ESTP','INFJ','INFP','INTJ','INTP','ISFJ','ISFP','ISTJ','ISTP') THEN upper(trim(target_mbti)) END AS target FROM type_ratings),
v AS (SELECT * FROM r WHERE source IS NOT NULL AND target IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate) AND rate BETWEEN 1 AND 5),
latest AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY rater_uno, source, target ORDER BY rated_at DESC, rating_id DESC) = 1),
pairs AS (SELECT source, target, avg(rate) AS rate, count(*) AS n_raters FROM latest GROUP BY source, target), split AS (SELECT source, target, rate, substr(md5('42|' || source || '|' || target), 1, 4) > 'cccc' AS is_test FROM pairs), train AS (SELECT source, target, rate FROM split WHERE NOT is_test), test AS (SELECT source, target, rate FROM split WHERE is_test), prof AS (SELECT * FROM train QUALIFY row_number() OVER (PARTITION BY source ORDER BY rate DESC, target) <= 16),
norms AS (SELECT source, sqrt(sum(rate * rate)) AS norm FROM prof GROUP BY source),
dots AS (SELECT a.source, b.source AS neighbour, sum(a.rate * b.rate) AS dot FROM prof a JOIN prof b ON a.target = b.target AND a.source <> b.source GROUP BY a.source, b.source),
sims AS (SELECT d.source, d.neighbour, d.dot / (na.norm * nb.norm) AS sim FROM dots d JOIN norms na ON na.source = d.source JOIN norms nb ON nb.source = d.neighbour),
nbrs AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY round(sim, 9) DESC, neighbour) AS rank FROM sims WHERE sim > 0 QUALIFY rank <= 16),
den AS (SELECT source, sum(sim) AS sim_total FROM nbrs GROUP BY source),
num AS (SELECT n.source, p.target, sum(n.sim * p.rate) AS num FROM nbrs n JOIN train p ON p.source = n.neighbour GROUP BY n.source, p.target),
sc AS (SELECT num.source, num.target, num / sim_total AS score FROM num JOIN den USING (source)
       WHERE num.source IN (SELECT source FROM test) AND NOT EXISTS (SELECT 1 FROM train q WHERE q.source = num.source AND q.target = num.target)),
chosen AS (SELECT source, target, score AS rate, row_number() OVER (PARTITION BY source ORDER BY round(score, 9) DESC, target) AS rank FROM sc WHERE score <> 0 QUALIFY rank <= 5),
popl AS (SELECT target, sum(rate) AS play, row_number() OVER (ORDER BY sum(rate) DESC, target) AS prank FROM train GROUP BY target),
nch AS (SELECT s.source, coalesce(count(c.target), 0) AS n_chosen FROM (SELECT DISTINCT source FROM test) s LEFT JOIN chosen c USING (source) GROUP BY s.source),
fill_c AS (SELECT nch.source, popl.target, popl.play, nch.n_chosen, row_number() OVER (PARTITION BY nch.source ORDER BY popl.prank) AS j
           FROM nch CROSS JOIN popl
           WHERE NOT EXISTS (SELECT 1 FROM train q WHERE q.source = nch.source AND q.target = popl.target)
             AND NOT EXISTS (SELECT 1 FROM chosen c WHERE c.source = nch.source AND c.target = popl.target)),
fill AS (SELECT source, target, play / 10.0 AS rate, n_chosen + j AS rank FROM fill_c WHERE n_chosen + j <= 5),
recs AS (SELECT source AS s_mbti, target AS o_mbti, rate, CAST(rank AS INT) AS rank FROM chosen UNION ALL
         SELECT source, target, rate, CAST(rank AS INT) FROM fill), g AS (SELECT r.s_mbti AS source, sum(coalesce(t.rate, 0) / log2(r.rank + 1)) AS dcg FROM recs r LEFT JOIN test t ON t.source = r.s_mbti AND t.target = r.o_mbti GROUP BY r.s_mbti),
ideal AS (SELECT source, sum(rate / log2(pos + 1)) AS ideal_dcg FROM (SELECT source, rate, row_number() OVER (PARTITION BY source ORDER BY rate DESC, target) AS pos FROM test) WHERE pos <= 5 GROUP BY source),
cnt AS (SELECT source, count(*) AS n_held_out FROM test GROUP BY source),
per AS (SELECT i.source, coalesce(g.dcg, 0) AS dcg, i.ideal_dcg, coalesce(g.dcg, 0) / i.ideal_dcg AS ndcg, c.n_held_out
        FROM ideal i JOIN cnt c USING (source) LEFT JOIN g USING (source) WHERE i.ideal_dcg > 0) SELECT avg(ndcg) AS ndcg, count(*) AS n_sources FROM per
