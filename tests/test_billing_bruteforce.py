"""Invoice lines, invoices and payment operations against a plain-Python pricing replay."""

import json
from decimal import ROUND_HALF_UP, Decimal

from meterworks.plans import billing


def money(x, places="0.01"):
    return x.quantize(Decimal(places), rounding=ROUND_HALF_UP)


def text(d):
    s = format(d.normalize(), "f")
    return "0" if s in ("-0", "0") else s


def price(quantity, rule):
    if rule.model == "tiered" and rule.tiers is not None:
        lower, total, tiers = Decimal(0), Decimal(0), []
        for t in rule.tiers:
            if quantity > lower:
                top = quantity if t.up_to is None else min(quantity, t.up_to)
                share = top - lower
                raw = share * (t.unit_price or Decimal(0))
                label = f"{text(lower)}+" if t.up_to is None else f"{text(lower)}-{text(t.up_to)}"
                tiers.append((label, share, t.unit_price, money(raw, "0.0001")))
                total += raw
            if t.up_to is not None:
                lower = t.up_to
        return money(total), "Tiered", tiers
    return money(quantity * (rule.unit_price or Decimal(0))), "$" + text(rule.unit_price or Decimal(0)), []


def test_payment_operations_laws(spark, sf001):
    ops = billing.payment_operations(spark, sf001).collect()
    runs = {r.invoice_id: r for r in billing.billing_run(spark, sf001).collect()}
    by_invoice = {}
    for o in ops:
        by_invoice.setdefault(o.invoice_id, []).append(o)
    assert set(by_invoice) == set(runs)
    for inv, steps in by_invoice.items():
        steps.sort(key=lambda o: o.step)
        run = runs[inv]
        assert [o.step for o in steps] == list(range(1, run.operation_count + 1))
        assert steps[0].action == "stripe.invoices.create" and steps[-1].action == "stripe.invoices.sendInvoice"
        items = [json.loads(o.payload) for o in steps if o.action == "stripe.invoiceItems.create"]
        assert len(items) == run.line_items
        assert sum(i["amount"] for i in items) == run.total_amount_cents
        create = json.loads(steps[0].payload)
        assert create["metadata"]["metering_invoice_id"] == inv and create["customer"] == f"cus_{run.customer_id}"
