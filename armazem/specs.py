"""Table specifications of the source extracts and of the warehouse.

A spec lists each column's Spark type, whether it is required (NOT NULL),
its maximum length in characters for text, the primary key and the
foreign keys.  Loads conform rows to the spec and check them against it
before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    references: dict[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype}" for c in self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the spec's columns in order, cast to the spec's types."""
        return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in self.columns])

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


MONEY = "decimal(18,2)"

# Source extracts, with the columns the jobs read.
SOURCES: dict[str, str] = {
    "pessoa_fisica": "id bigint, nome string, cpf string",
    "pessoa_juridica": "id bigint, razao_social string, cnpj string",
    "categoria": "id bigint, descricao string",
    "produto": "id bigint, id_fornecedor bigint, id_categoria bigint, nome string",
    "forma_pagamento": "id bigint, descricao string",
    "situacao_titulo": "id bigint, descricao string",
    "nota_fiscal": (
        "id bigint, id_vendedor bigint, id_cliente bigint, id_forma_pagto bigint, "
        "data_venda timestamp_ntz, numero_nf string, valor decimal(18,2)"
    ),
    "item_nota_fiscal": (
        "id bigint, id_nota_fiscal bigint, id_produto bigint, quantidade int, "
        "valor_unitario decimal(18,2), valor_venda_real decimal(18,2)"
    ),
    "parcela": "id bigint, id_nota_fiscal bigint, numero int, valor decimal(18,2)",
    "conta_receber": (
        "id bigint, id_parcela bigint, id_situacao bigint, id_forma_pagamento bigint, "
        "valor_original decimal(18,2), valor_atual decimal(18,2), vencimento timestamp_ntz, "
        "data_recebimento timestamp_ntz, atualizado_em timestamp_ntz"
    ),
    "conta_pagar": (
        "id bigint, id_situacao bigint, id_forma_pagamento bigint, valor_original decimal(18,2), "
        "valor_atual decimal(18,2), emissao date, vencimento date, data_pagamento date, "
        "documento string, descricao string, atualizado_em timestamp_ntz"
    ),
}

C = Column

DIM_CLIENTE = TableSpec(
    "DimCliente",
    (C("id_dim_cliente", "bigint", True), C("cliente", "string", max_length=255), C("tipo_cliente", "string", max_length=10)),
    ("id_dim_cliente",),
)
DIM_VENDEDOR = TableSpec(
    "DimVendedor",
    (C("id_dim_vendedor", "bigint", True), C("nome_vendedor", "string", max_length=255), C("cpf", "string", max_length=14)),
    ("id_dim_vendedor",),
)
DIM_FORNECEDOR = TableSpec(
    "DimFornecedor",
    (C("id_dim_fornecedor", "bigint", True), C("fornecedor", "string", max_length=255), C("cnpj_fornecedor", "string", max_length=20)),
    ("id_dim_fornecedor",),
)
DIM_FORMA_PAGAMENTO = TableSpec(
    "DimFormaPagamento",
    (C("id_dim_forma_pagamento", "bigint", True), C("descricao_forma_pagamento", "string", max_length=100)),
    ("id_dim_forma_pagamento",),
)
DIM_SITUACAO_TITULO = TableSpec(
    "DimSituacaoTitulo",
    (C("id_dim_situacao", "bigint", True), C("situacao_titulo", "string", max_length=100)),
    ("id_dim_situacao",),
)
DIM_PRODUTO = TableSpec(
    "DimProduto",
    (
        C("id_dim_produto", "bigint", True),
        C("id_fornecedor", "bigint"),
        C("categoria", "string", max_length=100),
        C("descricao_produto", "string", max_length=255),
    ),
    ("id_dim_produto",),
    {"id_fornecedor": "DimFornecedor"},
)
DIM_TEMPO = TableSpec(
    "DimTempo",
    (
        C("id_dim_tempo", "int", True),
        C("data", "date", True),
        C("ano", "int"),
        C("mes", "int"),
        C("dia", "int"),
        C("trimestre", "int"),
    ),
    ("id_dim_tempo",),
)
FATO_CONTAS_A_PAGAR = TableSpec(
    "FatoContasAPagar",
    (
        C("id_dim_conta_pagar", "bigint", True),
        C("id_dim_situacao", "bigint", True),
        C("id_dim_forma_pagamento", "bigint", True),
        C("id_dim_tempo_emissao", "int", True),
        C("id_dim_tempo_vencimento", "int", True),
        C("id_dim_tempo_pagamento", "int"),
        C("valor_original", MONEY),
        C("valor_atual", MONEY),
        C("documento", "string", max_length=100),
        C("descricao_pagamento", "string"),
    ),
    ("id_dim_conta_pagar",),
    {
        "id_dim_situacao": "DimSituacaoTitulo",
        "id_dim_forma_pagamento": "DimFormaPagamento",
        "id_dim_tempo_emissao": "DimTempo",
        "id_dim_tempo_vencimento": "DimTempo",
        "id_dim_tempo_pagamento": "DimTempo",
    },
)
FATO_CONTAS_A_RECEBER = TableSpec(
    "FatoContasAReceber",
    (
        C("id_dim_conta_receber", "bigint", True),
        C("id_dim_situacao", "bigint", True),
        C("id_dim_forma_pagamento", "bigint", True),
        C("id_dim_cliente", "bigint", True),
        C("id_dim_tempo_vencimento", "int", True),
        C("id_dim_tempo_recebimento", "int"),
        C("valor_parcela", MONEY),
        C("valor_original", MONEY),
        C("valor_atual", MONEY),
        C("numero_parcela", "int"),
        C("numero_nf", "string", max_length=50),
    ),
    ("id_dim_conta_receber",),
    {
        "id_dim_situacao": "DimSituacaoTitulo",
        "id_dim_forma_pagamento": "DimFormaPagamento",
        "id_dim_cliente": "DimCliente",
        "id_dim_tempo_vencimento": "DimTempo",
        "id_dim_tempo_recebimento": "DimTempo",
    },
)
FATO_VENDA = TableSpec(
    "FatoVenda",
    (
        C("chave_negocio", "string", True, 100),
        C("id_dim_produto", "bigint", True),
        C("id_dim_cliente", "bigint", True),
        C("id_dim_vendedor", "bigint", True),
        C("id_dim_forma_pagamento", "bigint", True),
        C("id_dim_tempo_venda", "int", True),
        C("numero_nf", "string", max_length=50),
        C("valor_total_nf", MONEY),
        C("quantidade", "int"),
        C("valor_unitario", MONEY),
        C("valor_venda_real", MONEY),
    ),
    ("chave_negocio",),
    {
        "id_dim_produto": "DimProduto",
        "id_dim_cliente": "DimCliente",
        "id_dim_vendedor": "DimVendedor",
        "id_dim_forma_pagamento": "DimFormaPagamento",
        "id_dim_tempo_venda": "DimTempo",
    },
)

WAREHOUSE: dict[str, TableSpec] = {
    s.name: s
    for s in (
        DIM_CLIENTE,
        DIM_VENDEDOR,
        DIM_FORNECEDOR,
        DIM_PRODUTO,
        DIM_FORMA_PAGAMENTO,
        DIM_SITUACAO_TITULO,
        DIM_TEMPO,
        FATO_VENDA,
        FATO_CONTAS_A_RECEBER,
        FATO_CONTAS_A_PAGAR,
    )
}

# The documented load order: dimensions before facts, supplier before product.
LOAD_ORDER = (
    "DimCliente",
    "DimVendedor",
    "DimFornecedor",
    "DimProduto",
    "DimFormaPagamento",
    "DimSituacaoTitulo",
    "DimTempo",
    "FatoVenda",
    "FatoContasAReceber",
    "FatoContasAPagar",
)
