"""Reference SQL (DuckDB dialect) for the warehouse rows, stated independently of the Spark plans.

Each constant is a list of common table expressions over the source
tables; report SQL prefixes its query with the ones it needs.  The
statements restate the load rules (trimming, lookups with -1, calendar
keys, rejection, latest version) so tests can compare the Spark jobs with
them.
"""

# Unicode white space and U+001C..U+001F, as a character class.
WS = r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def date_key(expr: str, default: str = "-1") -> str:
    d = f"CAST({expr} AS DATE)"
    return (
        f"CASE WHEN {d} BETWEEN DATE '2010-01-01' AND DATE '2030-12-31' "
        f"THEN CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER) ELSE {default} END"
    )


def key_date(expr: str) -> str:
    return f"make_date(CAST({expr} // 10000 AS BIGINT), CAST(({expr} // 100) % 100 AS BIGINT), CAST({expr} % 100 AS BIGINT))"


def look(expr: str, keys: str, key: str) -> str:
    return f"CASE WHEN {expr} IN (SELECT {key} FROM {keys}) THEN {expr} ELSE -1 END"


DIMENSIONS_CTE = f"""
dim_cliente AS (
  SELECT id AS id_dim_cliente, {strip('nome')} AS cliente,
         upper(substr(tipo, 1, 1)) || lower(substr(tipo, 2)) AS tipo_cliente
  FROM (SELECT DISTINCT * FROM (SELECT id, nome, 'fisica' AS tipo FROM pessoa_fisica
                                UNION ALL SELECT id, razao_social, 'juridica' FROM pessoa_juridica))
),
dim_vendedor AS (
  SELECT id AS id_dim_vendedor, {strip('nome')} AS nome_vendedor, {strip('cpf')} AS cpf
  FROM (SELECT DISTINCT id, nome, cpf FROM pessoa_fisica)
),
dim_fornecedor AS (
  SELECT id AS id_dim_fornecedor, {strip('razao_social')} AS fornecedor, {strip('cnpj')} AS cnpj_fornecedor
  FROM (SELECT DISTINCT id, razao_social, cnpj FROM pessoa_juridica)
),
dim_produto AS (
  SELECT id AS id_dim_produto, id_fornecedor, {strip('cat')} AS categoria, {strip('nome')} AS descricao_produto
  FROM (SELECT DISTINCT p.id, p.id_fornecedor, c.descricao AS cat, p.nome
        FROM produto p JOIN categoria c ON p.id_categoria = c.id)
),
dim_forma AS (
  SELECT id AS id_dim_forma_pagamento, {strip('descricao')} AS descricao_forma_pagamento
  FROM (SELECT DISTINCT id, descricao FROM forma_pagamento)
),
dim_situacao AS (
  SELECT id AS id_dim_situacao, {strip('descricao')} AS situacao_titulo
  FROM (SELECT DISTINCT id, descricao FROM situacao_titulo)
)"""

SALES_CTE = f"""
sales_rows AS (
  SELECT nf.id AS id_nota_fiscal, i.id AS id_item,
         CAST(nf.id AS VARCHAR) || '_' || CAST(i.id AS VARCHAR) AS chave_negocio,
         {look('i.id_produto', 'dim_produto', 'id_dim_produto')} AS id_dim_produto,
         {look('nf.id_cliente', 'dim_cliente', 'id_dim_cliente')} AS id_dim_cliente,
         {look('nf.id_vendedor', 'dim_vendedor', 'id_dim_vendedor')} AS id_dim_vendedor,
         {look('nf.id_forma_pagto', 'dim_forma', 'id_dim_forma_pagamento')} AS id_dim_forma_pagamento,
         {date_key('nf.data_venda')} AS id_dim_tempo_venda,
         nf.numero_nf, nf.valor AS valor_total_nf, i.quantidade, i.valor_unitario, i.valor_venda_real
  FROM nota_fiscal nf LEFT JOIN item_nota_fiscal i ON i.id_nota_fiscal = nf.id
),
fato_venda AS (
  SELECT chave_negocio, id_dim_produto, id_dim_cliente, id_dim_vendedor, id_dim_forma_pagamento,
         id_dim_tempo_venda, numero_nf, valor_total_nf, quantidade, valor_unitario, valor_venda_real
  FROM sales_rows WHERE id_dim_produto <> -1 AND id_dim_cliente <> -1 AND id_dim_tempo_venda <> -1
)"""

RECEIVABLES_CTE = f"""
receivable_rows AS (
  SELECT cr.id, cr.atualizado_em,
         {look('cr.id_situacao', 'dim_situacao', 'id_dim_situacao')} AS id_dim_situacao,
         {look('cr.id_forma_pagamento', 'dim_forma', 'id_dim_forma_pagamento')} AS id_dim_forma_pagamento,
         {look('nf.id_cliente', 'dim_cliente', 'id_dim_cliente')} AS id_dim_cliente,
         {date_key('cr.vencimento')} AS id_dim_tempo_vencimento,
         {date_key('cr.data_recebimento', 'NULL')} AS id_dim_tempo_recebimento,
         p.valor AS valor_parcela, cr.valor_original, cr.valor_atual, p.numero AS numero_parcela, nf.numero_nf
  FROM conta_receber cr JOIN parcela p ON cr.id_parcela = p.id JOIN nota_fiscal nf ON p.id_nota_fiscal = nf.id
),
fato_receber AS (
  SELECT id AS id_dim_conta_receber, id_dim_situacao, id_dim_forma_pagamento, id_dim_cliente,
         id_dim_tempo_vencimento, id_dim_tempo_recebimento, valor_parcela, valor_original, valor_atual,
         numero_parcela, numero_nf
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY atualizado_em DESC) AS rn
        FROM receivable_rows
        WHERE id_dim_situacao <> -1 AND id_dim_cliente <> -1 AND id_dim_tempo_vencimento <> -1)
  WHERE rn = 1
)"""

PAYABLES_CTE = f"""
payable_rows AS (
  SELECT id, atualizado_em,
         {look('id_situacao', 'dim_situacao', 'id_dim_situacao')} AS id_dim_situacao,
         {look('id_forma_pagamento', 'dim_forma', 'id_dim_forma_pagamento')} AS id_dim_forma_pagamento,
         {date_key('emissao')} AS id_dim_tempo_emissao,
         {date_key('vencimento')} AS id_dim_tempo_vencimento,
         {date_key('data_pagamento', 'NULL')} AS id_dim_tempo_pagamento,
         valor_original, valor_atual, documento, descricao AS descricao_pagamento
  FROM conta_pagar
),
fato_pagar AS (
  SELECT id AS id_dim_conta_pagar, id_dim_situacao, id_dim_forma_pagamento, id_dim_tempo_emissao,
         id_dim_tempo_vencimento, id_dim_tempo_pagamento, valor_original, valor_atual, documento, descricao_pagamento
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY atualizado_em DESC) AS rn
        FROM payable_rows
        WHERE id_dim_situacao <> -1 AND id_dim_tempo_emissao <> -1 AND id_dim_tempo_vencimento <> -1)
  WHERE rn = 1
)"""

TOTALS_CTE = """
invoice_totals AS (
  SELECT numero_nf, id_dim_cliente, id_dim_vendedor, id_dim_tempo_venda,
         sum(valor_venda_real) AS valor_total_venda, CAST(sum(quantidade) AS BIGINT) AS quantidade_total_itens
  FROM fato_venda GROUP BY numero_nf, id_dim_cliente, id_dim_vendedor, id_dim_tempo_venda
)"""

SLICE_CTE = f"""
slice AS (
  SELECT t.numero_nf, t.id_dim_cliente, t.id_dim_vendedor, r.id_dim_situacao, r.id_dim_forma_pagamento,
         {key_date('t.id_dim_tempo_venda')} AS data_venda,
         {key_date('r.id_dim_tempo_vencimento')} AS data_vencimento,
         {key_date('r.id_dim_tempo_recebimento')} AS data_recebimento,
         t.valor_total_venda, t.quantidade_total_itens, r.valor_parcela, r.numero_parcela,
         c.cliente, c.tipo_cliente, s.situacao_titulo, f.descricao_forma_pagamento,
         year({key_date('t.id_dim_tempo_venda')}) AS ano, month({key_date('t.id_dim_tempo_venda')}) AS mes
  FROM invoice_totals t
  LEFT JOIN fato_receber r ON t.numero_nf = r.numero_nf
  LEFT JOIN dim_cliente c ON t.id_dim_cliente = c.id_dim_cliente
  LEFT JOIN dim_situacao s ON r.id_dim_situacao = s.id_dim_situacao
  LEFT JOIN dim_forma f ON r.id_dim_forma_pagamento = f.id_dim_forma_pagamento
  WHERE t.id_dim_cliente IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


WAREHOUSE_CTES = with_ctes(DIMENSIONS_CTE, SALES_CTE, RECEIVABLES_CTE, PAYABLES_CTE, TOTALS_CTE, SLICE_CTE)
