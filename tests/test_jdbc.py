"""The publisher's MERGE statement (no database is needed to check its text)."""

from armazem.sources.jdbc import merge_statement


def test_merge_updates_non_key_columns_and_inserts_new_keys():
    sql = merge_statement("FatoVenda", "FatoVenda_staging", ["chave_negocio"], ["chave_negocio", "quantidade", "valor_venda_real"])
    assert sql == (
        "MERGE INTO FatoVenda t USING FatoVenda_staging s ON t.chave_negocio = s.chave_negocio "
        "WHEN MATCHED THEN UPDATE SET quantidade = s.quantidade, valor_venda_real = s.valor_venda_real "
        "WHEN NOT MATCHED THEN INSERT (chave_negocio, quantidade, valor_venda_real) "
        "VALUES (s.chave_negocio, s.quantidade, s.valor_venda_real)"
    )
    assert "DELETE" not in sql
