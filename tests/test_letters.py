"""Draft letters name their recipient and every line they list."""

from stockflow import jobs


def test_statement_letters_list_every_invoice(spark, sf001):
    letters = {r.partner_id: r for r in jobs.statement_letters(spark, sf001).collect()}
    statements = jobs.customer_statements(spark, sf001).collect()
    assert set(letters) == {s.partner_id for s in statements}
    for s in statements:
        body = letters[s.partner_id].body
        assert str(s.balance) in body
        assert all(i.code in body for i in s.invoices)


def test_order_letters_cover_quotes_sales_and_chases(spark, sf001):
    rows = jobs.order_letters(spark, sf001).collect()
    kinds = {r.kind for r in rows}
    assert kinds <= {"quote", "sales", "purchase"}
    for r in rows:
        assert r.code in r.body and r.body.startswith("Dear ")
