"""Builders on small made-up snapshots, including odd rows."""

import datetime as dt
from decimal import Decimal as D

from sources import T0, snapshot

from starloom.plans.dimensions import (
    build_dim_customer, build_dim_date, build_dim_geography, build_dim_order_channel,
    build_dim_payment_method, build_dim_product, build_dim_sales_territory,
)
from starloom.plans.fact import build_fact_online_sales


def header(i, **kw):
    row = dict(sales_order_id=i, sales_order_number=f"SO{i}", online_order_flag=True,
               order_date=dt.datetime(2022, 3, 9), customer_id=41, territory_id=3,
               ship_method_id=4, credit_card_id=6, freight=D("12"), sub_total=D("132.42"),
               modified_date=T0, revision_number=1, due_date=T0, status=5, tax_amt=D(0),
               total_due=D(0))
    row.update(kw)
    return row


def line(order, detail, product, qty, price, disc, total):
    return dict(sales_order_id=order, sales_order_detail_id=detail, product_id=product,
                order_qty=qty, unit_price=D(price), unit_price_discount=D(disc),
                line_total=D(total), modified_date=T0, special_offer_id=1)


def product(i, name, code, cost):
    return dict(product_id=i, name=name, product_number=code, standard_cost=D(cost),
                list_price=D(1), modified_date=T0, sell_start_date=T0, make_flag=True,
                finished_goods_flag=True, safety_stock_level=1)


def one_order(spark):
    """One made-up online order of two lines, the second stored twice."""
    return snapshot(
        spark,
        order_header=[header(70, ship_date=dt.datetime(2022, 3, 12))],
        order_detail=[line(70, 5, 21, 1, "80.5000", "0.1000", "72.450000"),
                      line(70, 8, 22, 3, "19.9900", "0.0000", "59.970000"),
                      line(70, 8, 22, 3, "19.9900", "0.0000", "59.970000")],
        credit_card=[dict(credit_card_id=6, card_type="Lumen", card_number="x", exp_month=1,
                          exp_year=2030, modified_date=T0)],
        product=[product(21, " Lantern ", " LN-21 ", "44.5"), product(22, "Wick", "WK-22", "7.25")],
        sales_customer=[dict(customer_id=41, person_id=9, account_number="A",
                             email_promotion=0, modified_date=T0)],
        address=[dict(address_id=1, business_entity_id=9, address_type_id=2, city="Kaloro",
                      state_province_id=8)],
        state_province=[dict(state_province_id=8, state_province_code="KA",
                             country_region_code="TL", territory_id=3)],
        sales_territory=[dict(territory_id=3, name=" Coast ", country_region_code="TL",
                              group_name="g", sales_ytd=D(0), modified_date=T0)],
        country_region=[dict(country_region_code="TL", name="Testland", modified_date=T0)],
        ship_method=[dict(ship_method_id=4, name="Barge", ship_base=D(1), ship_rate=D(1),
                          modified_date=T0)],
    )


def test_fact_of_one_order(spark):
    built = build_fact_online_sales(one_order(spark))
    assert built.quarantine.count() == 0
    first, second = sorted(built.fact.collect(), key=lambda r: r.order_line_number)
    assert (first.order_key, first.order_line_number, first.channel_key,
            first.payment_method_key) == ("SO70", 1, 1, 1)
    assert (first.order_date_key, first.ship_date_key) == (20220309, 20220312)
    # The freight of 12 is shared by line total: 12 * 72.45 / 132.42 and 12 * 59.97 / 132.42.
    assert (first.catalog_price, first.discount_amount, first.discount_pctg,
            first.transaction_price, first.delivery_cost, first.product_cost) == \
        (D("80.50"), D("8.05"), 10, D("72.45"), D("6.57"), D("44.50"))
    assert (second.quantity, second.catalog_price, second.discount_amount, second.discount_pctg,
            second.transaction_price, second.delivery_cost, second.product_cost) == \
        (3, D("19.99"), D("0.00"), 0, D("19.99"), D("5.43"), D("7.25"))


def test_fact_quarantines_unknown_keys_and_overflow(spark):
    src = one_order(spark)
    src = src.replace(
        order_header=src["order_header"].unionByName(spark.createDataFrame(
            [tuple(header(2, customer_id=999, sales_order_number="SO2").get(n)
                   for n in src["order_header"].columns)], src["order_header"].schema)),
        order_detail=src["order_detail"].unionByName(spark.createDataFrame(
            [tuple(line(2, 9, 21, 1, "100000.0000", "0", "100000").get(n)
                   for n in src["order_detail"].columns)], src["order_detail"].schema)))
    built = build_fact_online_sales(src)
    reasons = [r.quarantine_reason for r in built.quarantine.collect()]
    assert reasons == ["unknown customer_key, overflow catalog_price, overflow transaction_price"]
    assert built.fact.count() == 2


def test_dimensions_on_odd_rows(spark):
    src = snapshot(
        spark,
        order_header=[header(1), header(1), header(2, online_order_flag=None),
                      header(3, online_order_flag=False, order_date=dt.datetime(2010, 1, 1))],
        credit_card=[dict(credit_card_id=i, card_type=t, card_number="x", exp_month=1,
                          exp_year=1, modified_date=T0)
                     for i, t in enumerate([" Lumen", "Lumen", "", None, "Vista", "Vista"])],
        sales_territory=[dict(territory_id=1, name=" A ", country_region_code="US"),
                         dict(territory_id=2, name="B", country_region_code="FR"),
                         dict(territory_id=3, name="C", country_region_code="IM")],
        country_region=[dict(country_region_code="US", name="United States"),
                        dict(country_region_code="FR", name=" France\t")],
        address=[dict(address_id=1, business_entity_id=7, address_type_id=2, city="Kaloro",
                      state_province_id=1),
                 dict(address_id=2, business_entity_id=7, address_type_id=1, city="KALORO",
                      state_province_id=2),
                 dict(address_id=3, business_entity_id=8, address_type_id=1, city="Kaloro ",
                      state_province_id=1),
                 dict(address_id=4, business_entity_id=9, address_type_id=1, city="  ",
                      state_province_id=1),
                 dict(address_id=5, business_entity_id=9, address_type_id=2, city="X",
                      state_province_id=999)],
        state_province=[dict(state_province_id=1, country_region_code="US", territory_id=1),
                        dict(state_province_id=2, country_region_code="US", territory_id=None)],
        sales_customer=[dict(customer_id=1, person_id=7), dict(customer_id=2, person_id=8),
                        dict(customer_id=3, person_id=9), dict(customer_id=4, person_id=None),
                        dict(customer_id=5, person_id=55)],
        product=[dict(product_id=1, name=" P ", product_number=None, product_subcategory_id=99)],
    )
    dates = build_dim_date(src)
    assert dates.count() == 3 * 365  # 2021 to 2023: the in-store and NULL-flag orders are ignored
    assert [tuple(r) for r in build_dim_order_channel(src).orderBy("order_channel_key")
            .collect()] == [(1, "Online"), (2, "In-Store")]
    pm = [tuple(r) for r in build_dim_payment_method(src).orderBy("payment_method_key").collect()]
    assert pm == [(0, "None"), (1, ""), (2, ""), (3, "Lumen"), (4, "Lumen"), (5, "Vista")]
    terr = [tuple(r) for r in build_dim_sales_territory(src).orderBy("sales_territory_key")
            .collect()]
    assert terr == [(1, "A", 2, "United States", "US"), (2, "B", 1, "France", "FR")]
    geo = [tuple(r) for r in build_dim_geography(src).orderBy("geography_key").collect()]
    assert geo == [
        (1, 1, "United States", "US", 1, "", 1),
        (2, 1, "United States", "US", 2, "KALORO", None),
        (3, 1, "United States", "US", 3, "Kaloro", 1),
        (4, 1, "United States", "US", 4, "Kaloro", 1),
    ]
    cust = {r.customer_key: r.geography_key for r in build_dim_customer(src).collect()}
    assert cust == {1: 4, 2: 4, 3: None, 4: None, 5: None}
    prod = build_dim_product(src).first()
    assert (prod.product_code, prod.product_name, prod.subcategory_key) == ("", "P", None)
