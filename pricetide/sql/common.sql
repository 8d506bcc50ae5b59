-- Shared steps of the price refresh in DuckDB SQL over the landed tables.
-- Pages are counted with a window over each feed (a second formulation of
-- the page rule, independent of the Spark aggregate and anti-join plan).
cands AS (
  SELECT id AS account_id, client_id AS tenant_id FROM account_list WHERE status_1 = 'Active'
),
app_rows AS (
  SELECT DISTINCT account_id, attribute_value AS app_id
  FROM account_service_data WHERE attribute_id = 4 AND attribute_value IS NOT NULL
),
owners AS (
  SELECT a.app_id, min(c.account_id) AS owner_account_id, count(*) AS sharing_accounts
  FROM app_rows a JOIN cands c USING (account_id) GROUP BY a.app_id
),
survivors AS (SELECT DISTINCT owner_account_id AS account_id FROM owners),
creds AS (
  SELECT account_id,
         count(CASE WHEN attribute_id = 3 THEN 1 END) > 0 AS has_token,
         max(CASE WHEN attribute_id = 4 THEN attribute_value END) AS oauth_client_id,
         max(CASE WHEN attribute_id = 5 THEN attribute_value END) AS campaign_id
  FROM account_service_data WHERE attribute_value IS NOT NULL AND attribute_id IN (3, 4, 5)
  GROUP BY account_id
),
chosen AS (
  SELECT s.account_id, c.tenant_id, cr.oauth_client_id, cr.campaign_id
  FROM survivors s JOIN creds cr USING (account_id) JOIN cands c USING (account_id)
  WHERE cr.has_token AND cr.oauth_client_id IS NOT NULL AND cr.campaign_id IS NOT NULL
),
resp_typed AS (
  SELECT r.*, CASE WHEN json_valid(body) THEN json_type(body) END AS jt FROM responses r
),
resp_env AS (
  SELECT *,
    CASE WHEN jt = 'OBJECT' THEN json_exists(body, '$.status') ELSE false END AS has_status,
    CASE WHEN jt = 'OBJECT' THEN json_exists(body, '$.result') ELSE false END AS has_result,
    CASE WHEN jt = 'OBJECT' THEN json_extract_string(body, '$.status') END AS status
  FROM resp_typed
),
resp_rows AS (
  SELECT *,
    CASE WHEN http_status IS NULL THEN 'transport'
         WHEN http_status >= 400 THEN 'http_error'
         WHEN NOT has_status THEN 'bad_body'
         WHEN status IS NOT DISTINCT FROM 'ERROR' THEN 'error_status'
         WHEN NOT has_result THEN 'bad_body'
         ELSE 'ok' END AS cause
  FROM resp_env
),
sr AS (
  SELECT DISTINCT ON (account_id, endpoint, run_date, seq)
    account_id, endpoint, run_date, seq, http_status, body, fetched_at, landed_at, status, cause,
    cause = 'ok' AS ok,
    CASE WHEN cause = 'ok' THEN nullif(json_extract_string(body, '$.result.paging.nextPageToken'), '') END
      AS next_page_token
  FROM resp_rows
),
paged AS (
  SELECT *, row_number() OVER w - 1 AS rn,
    bool_and(ok) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS all_ok,
    coalesce(bool_and(next_page_token IS NOT NULL) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
      AS prev_tokens
  FROM sr WHERE endpoint IN ('mappings', 'offers') AND seq >= 0
  WINDOW w AS (PARTITION BY account_id, endpoint, run_date ORDER BY seq)
),
counted AS (
  SELECT account_id, endpoint, run_date, seq, body FROM paged WHERE rn = seq AND all_ok AND prev_tokens
  UNION ALL
  SELECT account_id, endpoint, run_date, seq, body FROM sr WHERE endpoint IN ('suggestions', 'tariffs') AND ok
),
map_lists AS (
  SELECT account_id, run_date, seq, json_extract(body, '$.result.offerMappingEntries[*]') AS l
  FROM counted WHERE endpoint = 'mappings'
),
entries_raw AS (
  SELECT account_id, run_date, seq, unnest(l) AS e, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos
  FROM map_lists
),
entries AS (
  SELECT account_id, run_date, seq, pos, TRY_CAST(json_extract(e, '$.mapping.marketSku') AS BIGINT) AS product_id,
         json_extract_string(e, '$.offer.shopSku') AS offer_id
  FROM entries_raw
),
catalog AS (
  SELECT account_id, run_date, product_id, offer_id, seq AS first_seq, pos AS first_pos, entries FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, run_date, product_id ORDER BY seq, pos) AS rk,
           count(*) OVER (PARTITION BY account_id, run_date, product_id) AS entries
    FROM entries WHERE product_id IS NOT NULL) WHERE rk = 1
),
offer_lists AS (
  SELECT account_id, run_date, seq, json_extract(body, '$.result.offers[*]') AS l FROM counted WHERE endpoint = 'offers'
),
offers_raw AS (
  SELECT account_id, run_date, seq, unnest(l) AS o, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos
  FROM offer_lists
),
offers_typed AS (
  SELECT account_id, run_date, seq, pos, TRY_CAST(json_extract(o, '$.marketSku') AS BIGINT) AS product_id,
    json_extract(o, '$.price') AS pj, json_extract_string(o, '$.price.vat') AS raw_vat,
    TRY_CAST(json_extract_string(o, '$.price.value') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(o, '$.price.discountBase') AS DOUBLE) AS old_price
  FROM offers_raw
),
offers AS (
  SELECT account_id, run_date, seq, pos, product_id,
    coalesce(product_id IS NOT NULL AND product_id <> 0 AND json_type(pj) = 'OBJECT' AND len(json_keys(pj)) > 0, false)
      AS valid,
    price, old_price,
    CASE WHEN TRY_CAST(raw_vat AS DOUBLE) = floor(TRY_CAST(raw_vat AS DOUBLE))
         THEN CAST(TRY_CAST(raw_vat AS DOUBLE) AS INTEGER) END AS vat_code,
    raw_vat, seq * 2147483648 + pos * 2048 AS ord
  FROM offers_typed
),
offers_rated AS (
  SELECT *, CAST(CASE WHEN NOT valid THEN NULL WHEN raw_vat IS NULL THEN 0.0
                 WHEN vat_code = 2 THEN 0.1 WHEN vat_code IN (5, 6) THEN 0.0 WHEN vat_code = 7 THEN 0.2 END AS DOUBLE)
              AS vat_rate
  FROM offers
),
prices AS (
  SELECT account_id, run_date, product_id,
    arg_max(price, ord) AS price, arg_max(old_price, ord) AS old_price,
    (list(vat_rate ORDER BY ord DESC))[1] AS vat, count(*) AS offers
  FROM offers_rated WHERE valid GROUP BY account_id, run_date, product_id
),
sugg_lists AS (
  SELECT account_id, run_date, seq, json_extract(body, '$.result.offers[*]') AS l FROM counted WHERE endpoint = 'suggestions'
),
sugg_offers AS (
  SELECT account_id, run_date, seq, unnest(l) AS o, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos
  FROM sugg_lists
),
sugg_valid AS (
  SELECT *, TRY_CAST(json_extract(o, '$.marketSku') AS BIGINT) AS product_id,
         json_extract(o, '$.priceSuggestion[*]') AS sl
  FROM sugg_offers
),
sugg_items AS (
  SELECT account_id, run_date, seq, pos, product_id, unnest(sl) AS s,
         CAST(generate_subscripts(sl, 1) - 1 AS INTEGER) AS sub_pos
  FROM sugg_valid WHERE product_id IS NOT NULL AND product_id <> 0 AND len(sl) > 0
),
buybox_items AS (
  SELECT account_id, run_date, seq, pos, sub_pos, product_id,
         TRY_CAST(json_extract(s, '$.price') AS DOUBLE) AS recommended_price
  FROM sugg_items
  WHERE json_extract_string(s, '$.type') = 'BUYBOX' AND TRY_CAST(json_extract(s, '$.price') AS DOUBLE) IS NOT NULL
),
buybox AS (
  SELECT account_id, run_date, product_id,
         arg_max(recommended_price, seq * 2147483648 + pos * 2048 + sub_pos) AS recommended_price
  FROM buybox_items GROUP BY ALL
),
tariff_lists AS (
  SELECT account_id, run_date, seq, json_extract(body, '$.result.shopSkus[*]') AS l FROM counted WHERE endpoint = 'tariffs'
),
tariff_skus AS (
  SELECT account_id, run_date, seq, unnest(l) AS o, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos
  FROM tariff_lists
),
tariff_valid AS (
  SELECT *, TRY_CAST(json_extract(o, '$.marketSku') AS BIGINT) AS product_id,
         json_extract_string(o, '$.shopSku') AS offer_id, json_extract(o, '$.tariffs[*]') AS tl
  FROM tariff_skus
),
tariff_items AS (
  SELECT account_id, run_date, seq, pos, CAST(generate_subscripts(tl, 1) - 1 AS INTEGER) AS sub_pos,
         product_id, offer_id, unnest(tl) AS t
  FROM tariff_valid
  WHERE length(offer_id) > 0 AND product_id IS NOT NULL AND product_id <> 0 AND len(tl) > 0
),
tariff_typed AS (
  SELECT account_id, run_date, seq, pos, sub_pos, product_id, offer_id,
         json_extract_string(t, '$.type') AS type,
         TRY_CAST(json_extract(t, '$.percent') AS DOUBLE) AS percent,
         TRY_CAST(json_extract(t, '$.amount') AS DOUBLE) AS amount,
         seq * 2147483648 + pos * 2048 + sub_pos AS ord
  FROM tariff_items
),
tariffs AS (
  SELECT account_id, run_date, product_id, offer_id,
    arg_max(CASE WHEN type = 'FEE' THEN percent END, ord) AS sales_percent,
    arg_max(CASE WHEN type = 'FULFILLMENT' THEN amount END, ord) AS fbo_fulfillment_amount,
    arg_max(CASE WHEN type = 'AGENCY_COMMISSION' THEN percent END, ord) AS equering_cost
  FROM tariff_typed WHERE type IN ('FEE', 'FULFILLMENT', 'AGENCY_COMMISSION') GROUP BY ALL
),
rejected AS (
  SELECT account_id, run_date, 'invalid_catalog' AS reason, arg_min(seq, seq * 2147483648 + pos * 2048) AS seq,
         arg_min(pos, seq * 2147483648 + pos * 2048) AS pos
  FROM entries WHERE product_id IS NULL GROUP BY account_id, run_date
  UNION ALL
  SELECT account_id, run_date, 'unknown_vat', arg_min(seq, ord), arg_min(pos, ord)
  FROM offers_rated WHERE valid AND raw_vat IS NOT NULL AND vat_rate IS NULL GROUP BY account_id, run_date
),
history AS (
  SELECT c.account_id, c.product_id, c.offer_id, p.price, p.old_price, p.vat, b.recommended_price,
         t.sales_percent, t.fbo_fulfillment_amount, t.equering_cost, ch.campaign_id AS api_id,
         CAST(2 AS INTEGER) AS shop_id, c.run_date AS date
  FROM catalog c
  JOIN chosen ch USING (account_id)
  LEFT JOIN prices p USING (account_id, run_date, product_id)
  LEFT JOIN buybox b USING (account_id, run_date, product_id)
  LEFT JOIN tariffs t ON t.account_id = c.account_id AND t.run_date = c.run_date AND t.product_id = c.product_id
                     AND t.offer_id = c.offer_id
  WHERE NOT EXISTS (SELECT 1 FROM rejected r WHERE r.account_id = c.account_id AND r.run_date = c.run_date)
),
run_dates AS (SELECT DISTINCT run_date FROM responses),
issues_all AS (
  SELECT s.account_id, s.run_date, 'failed_response' AS reason, s.endpoint, s.seq FROM sr s
  WHERE NOT s.ok AND s.endpoint IN ('mappings', 'offers', 'suggestions', 'tariffs')
    AND s.account_id IN (SELECT account_id FROM chosen)
  UNION ALL
  SELECT c.account_id, d.run_date, 'empty_catalog', 'mappings', CAST(NULL AS INTEGER) FROM chosen c, run_dates d
  WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.account_id = c.account_id AND e.run_date = d.run_date)
  UNION ALL
  SELECT r.account_id, r.run_date, r.reason, CASE WHEN r.reason = 'invalid_catalog' THEN 'mappings' ELSE 'offers' END,
         r.seq
  FROM rejected r WHERE r.account_id IN (SELECT account_id FROM chosen)
  UNION ALL
  SELECT s.account_id, d.run_date, 'incomplete_credentials', CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER)
  FROM survivors s LEFT JOIN creds cr USING (account_id), run_dates d
  WHERE NOT coalesce(cr.has_token, false) OR cr.campaign_id IS NULL
),
chunk_base AS (
  SELECT c.account_id, c.product_id, c.offer_id,
         row_number() OVER (PARTITION BY c.account_id ORDER BY c.first_seq, c.first_pos) - 1 AS idx,
         EXISTS (SELECT 1 FROM rejected r WHERE r.account_id = c.account_id AND r.run_date = c.run_date) AS withheld
  FROM catalog c WHERE c.run_date = DATE '2026-11-25' AND c.account_id IN (SELECT account_id FROM chosen)
),
req_json AS (
  SELECT request_id, received_at, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.client_id') END AS c
  FROM refresh_requests
),
req_conv AS (
  SELECT *, json_type(c) AS ct,
    CASE json_type(c)
      WHEN 'BIGINT' THEN TRY_CAST(c AS BIGINT) WHEN 'UBIGINT' THEN TRY_CAST(c AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(c AS DOUBLE)) AS BIGINT)
      WHEN 'BOOLEAN' THEN CASE WHEN CAST(c AS BOOLEAN) THEN 1 ELSE 0 END
      WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(c, '$'), '^\s*[+-]?[0-9]+\s*$')
                               THEN TRY_CAST(regexp_replace(json_extract_string(c, '$'), '^\s+|\s+$', '', 'g') AS BIGINT) END
    END AS one,
    CASE WHEN json_type(c) = 'ARRAY' THEN list_transform(json_extract(c, '$[*]'), lambda x:
      CASE json_type(x)
        WHEN 'BIGINT' THEN TRY_CAST(x AS BIGINT) WHEN 'UBIGINT' THEN TRY_CAST(x AS BIGINT)
        WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(x AS DOUBLE)) AS BIGINT)
        WHEN 'BOOLEAN' THEN CASE WHEN CAST(x AS BOOLEAN) THEN 1 ELSE 0 END
        WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(x, '$'), '^\s*[+-]?[0-9]+\s*$')
                                 THEN TRY_CAST(regexp_replace(json_extract_string(x, '$'), '^\s+|\s+$', '', 'g') AS BIGINT) END
      END) END AS many
  FROM req_json
),
requests_valid AS (
  SELECT request_id, received_at,
    CASE WHEN ct = 'VARCHAR' AND json_extract_string(c, '$') = 'all' THEN 'all'
         WHEN one IS NOT NULL THEN 'tenant'
         WHEN many IS NOT NULL AND len(list_filter(many, lambda y: y IS NULL)) = 0 THEN 'tenants' END AS kind,
    one, many
  FROM req_conv
)
