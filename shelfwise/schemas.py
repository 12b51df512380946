"""Declared schemas of the landed feeds and of the keyed output tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Columns of one assembly task as landed (snake_case, flattened from the page).
TASK_FIELDS = """
    id bigint, nm_id bigint, chrt_id bigint, article string, supply_id string,
    rid string, order_uid string, created_at string, price bigint,
    converted_price bigint, scan_price bigint, currency_code int,
    converted_currency_code int, warehouse_id int, office_id int, cargo_type int,
    delivery_type string, color_code string, comment string, address string,
    is_zero_order boolean, offices array<string>, skus array<string>,
    options map<string,string>
"""

FEED_SCHEMAS = {
    "assembly_tasks": "account string, batch bigint, page int, pos int, " + TASK_FIELDS,
    "task_statuses": "account string, batch bigint, id bigint, supplier_status string, "
                     "wb_status string",
    "order_status_log": "order_id bigint, status string, created_at timestamp",
    "task_articles": "task_id bigint, article_id bigint",
    "article": "nm_id bigint, local_vendor_code string, vendor_code string, title string",
    "supplies": "account string, batch bigint, id string, name string, done boolean, "
                "created_at string, closed_at string, scan_dt string, reject_dt string, "
                "destination_office_id int, cargo_type int",
    "supply_orders": "account string, batch bigint, supply_id string, id bigint, nm_id bigint, "
                     "chrt_id bigint, article string, rid string, order_uid string, "
                     "created_at string, price bigint, converted_price bigint, scan_price bigint, "
                     "currency_code int, converted_currency_code int, warehouse_id int, "
                     "cargo_type int, color_code string, is_zero_order boolean, "
                     "offices array<string>, skus array<string>, options map<string,string>",
    "reshipments": "account string, fetched_on date, supply_id string, order_id bigint",
    "act_sheets": "account string, category string, landed_on date, document string, "
                  "row_no int, cells array<string>",
    "stock_reserves": "product_id string, "
                      "delivery_type_data array<struct<reserve_type:string,current_reserve:bigint>>",
    "stock_balances": "product_id string, warehouse_id int, physical_quantity bigint, "
                      "available_quantity bigint",
    "stock_report": "row_no bigint, cells array<string>",
}


def ddl_schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(" ".join(ddl.split()))


@dataclass(frozen=True)
class Column:
    """One declared output column; ``max_len`` enforces a varchar length."""

    name: str
    type: str
    max_len: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A keyed table: ordered columns, key columns and the load-order column.

    ``version`` names a column stored next to the declared ones.  It records
    the load (batch or day) that wrote each key, so a late older load can
    never replace newer values.  ``ties`` settles differing rows of one key in one
    load: they ``fail`` it, or the ``first`` by account and the landing places in
    ``order`` wins, or the ``greatest`` by column order.

    ``span`` is for tables whose first key is a number that grows with time: each
    load is then stored by ranges of so many numbers, which are compacted apart.
    """

    name: str
    columns: tuple
    keys: tuple = ()
    version: str | None = None
    ties: str = "fail"
    order: tuple = ()
    span: int | None = None

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def _cols(text: str) -> tuple:
    out = []
    for part in text.split(";"):
        part = part.strip()
        if not part:
            continue
        name, typ = part.split(None, 1)
        max_len = None
        if typ.startswith("varchar("):
            max_len = int(typ[len("varchar("):-1])
            typ = "string"
        out.append(Column(name, typ, max_len))
    return tuple(out)


STATUS_MODEL = TableSpec(
    "assembly_task_status_model",
    _cols("""date date; nm_id bigint; local_vendor_code string; vendor_code string; id bigint;
    supplier_status string; wb_status string; supply_id string; address string;
    scan_price decimal(10,3); price decimal(10,3); converted_price decimal(10,3); comment string;
    delivery_type string; order_uid string; color_code string; rid string; created_at timestamp;
    created_at_msk timestamp_ntz; offices string; skus string; warehouse_id int; chrt_id bigint;
    currency_code int; converted_currency_code int; cargo_type int; is_zero_order boolean;
    options string; office_id int; account varchar(50)"""),
    keys=("id", "supplier_status", "wb_status"),
    version="load_batch",
    ties="first",
    order=("load_page", "load_pos"),
    span=10_000_000,
)

SUPPLIES_DATA = TableSpec(
    "supplies_data",
    _cols("""closed_at timestamp_ntz; scan_dt timestamp_ntz; reject_dt timestamp_ntz;
    destination_office_id int; id varchar(255); name string; created_at timestamp_ntz;
    cargo_type int; done boolean; account varchar(255); created_at_db timestamp_ntz"""),
    keys=("id",),
    version="load_batch",
)

SUPPLY_HISTORY = TableSpec(
    "supplies_history",
    SUPPLIES_DATA.columns + (Column("batch", "bigint"),),
)

SUPPLIES_AND_ORDERS = TableSpec(
    "supplies_and_orders",
    _cols("""supply_id varchar(255); scan_price decimal(38,6); order_uid varchar(255);
    local_vendor_code varchar(255); article varchar(255); color_code varchar(255);
    rid varchar(255); created_at timestamp_ntz; offices varchar(255); skus varchar(255);
    id bigint; warehouse_id int; nm_id bigint; chrt_id bigint; price decimal(10,2);
    converted_price decimal(10,2); currency_code int; converted_currency_code int;
    cargo_type int; is_zero_order boolean; options varchar(255); account varchar(255)"""),
    keys=("id",),
    version="load_batch",
)

RE_SHIPMENTS = TableSpec(
    "re_shipments",
    _cols("supply_id string; order_id bigint; date date; account string"),
    keys=("order_id", "account"),
    version="load_day",
    ties="greatest",
)

ACCEPTANCE_FBS = TableSpec(
    "acceptance_fbs_acts_new",
    _cols("""num int; order_number varchar(255); unit varchar(50); sticker varchar(255);
    quantity int; document varchar(255); document_number varchar(50); date date;
    account varchar(50)"""),
    keys=("order_number", "sticker", "document_number"),
    version="load_day",
)

ACCEPTANCE_FBO = TableSpec(
    "acceptance_fbo_acts_new",
    _cols("""num int; product_name varchar(255); unit varchar(50); barcode varchar(50);
    vendor_code varchar(50); size varchar(50); kiz varchar(255); box_barcode varchar(50);
    quantity int; document varchar(255); document_number varchar(50); date date;
    shk_id bigint; account varchar(100)"""),
    keys=("vendor_code", "box_barcode", "document_number", "shk_id"),
    version="load_day",
)

ACT_CHECKS = TableSpec(
    "act_checks",
    _cols("""account string; document string; document_number string; lines bigint; orders bigint;
    stickers bigint; units bigint"""),
    keys=("account", "document", "document_number"),
    version="load_no",
    ties="greatest",
)
