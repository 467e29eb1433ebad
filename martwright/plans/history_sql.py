"""Reference SQL for the jobs on past states, origins, addresses and merged customers, over the source tables as views."""

from __future__ import annotations

from martwright.plans.reference_sql import WAREHOUSE_CTES

_FACT_KEY = "customer_name, customer_email, craftsman_name, craftsman_email, product_name, product_description, product_price, order_created_date"
_COMPLETE = " and ".join(f"{c} is not null" for c in _FACT_KEY.split(", ")[:-1])
_BEST_FIRST = "order_completion_date desc nulls last, order_status asc nulls last"

# Every order row with the table it comes from, joined as the load joins it; rows without a partner keep nulls.
_ORIGINS = f"""
with origins as (
    select 'wide_orders' as source_table, order_id, updated_at, true as joined, {_FACT_KEY}, order_completion_date, order_status
    from wide_orders
    union all
    select 'master_orders', o.order_id, o.updated_at, p.craftsman_id is not null, o.customer_name, o.customer_email,
           p.craftsman_name, p.craftsman_email, p.product_name, p.product_description, p.product_price,
           o.order_created_date, o.order_completion_date, o.order_status
    from master_orders o left join master_products p on o.craftsman_id = p.craftsman_id and o.product_id = p.product_id
    union all
    select 'shop_orders', o.order_id, o.updated_at, c.craftsman_id is not null and u.customer_id is not null,
           u.customer_name, u.customer_email, c.craftsman_name, c.craftsman_email,
           o.product_name, o.product_description, o.product_price, o.order_created_date, o.order_completion_date, o.order_status
    from shop_orders o left join shop_craftsmen c on o.craftsman_id = c.craftsman_id
                       left join shop_customers u on o.customer_id = u.customer_id
    union all
    select 'ext_orders', o.order_id, o.updated_at, u.customer_id is not null, u.customer_name, u.customer_email,
           o.craftsman_name, o.craftsman_email, o.product_name, o.product_description, o.product_price,
           o.order_created_date, o.order_completion_date, o.order_status
    from ext_orders o left join (select distinct customer_id, customer_name, customer_email from ext_customers) u
      on o.customer_id = u.customer_id
)"""

TRACE_SOURCE_ORDERS_SQL = f"""{_ORIGINS}, counted as (
    select *, joined and {_COMPLETE} as valid, count(*) as n_copies from origins group by all
),
ranked as (
    select *, rank() over (partition by valid, {_FACT_KEY} order by {_BEST_FIRST}) as place from counted
)
select source_table, order_id, updated_at, n_copies,
       case when not joined then 'orphaned' when not valid then 'rejected' when place = 1 then 'loaded' else 'superseded' end as outcome,
       {", ".join(f"case when valid then {c} end as {c}" for c in _FACT_KEY.split(", "))}
from ranked"""

REPORT_RESTATEMENTS_SQL = f"""{_ORIGINS}, loads as (
    select cast(unnest(generate_series(date '2021-02-01', date '2024-04-01', interval 1 month)) as date) as load_date
),
versions as (
    select load_date, {_FACT_KEY}, order_status,
           row_number() over (partition by load_date, {_FACT_KEY} order by {_BEST_FIRST}) as place
    from origins join loads on updated_at < load_date
    where joined and {_COMPLETE}
)
select load_date, strftime(order_created_date, '%Y-%m') as report_period, count(*) as count_order,
       cast(sum(product_price) as decimal(25,2)) as customer_money, count(*) filter (order_status = 'done') as count_order_done
from versions where place = 1 group by all"""

CUSTOMER_ADDRESS_HISTORY_SQL = """
with rows as (
    select customer_name, customer_email, customer_address, order_created_date, updated_at from wide_orders
    union all
    select customer_name, customer_email, customer_address, order_created_date, updated_at from master_orders
),
days as (
    select *, row_number() over (partition by customer_name, customer_email, order_created_date
                                 order by updated_at desc, customer_address) as place
    from rows
    where customer_name is not null and customer_email is not null and customer_address is not null
),
moves as (
    select *, lag(customer_address) over (partition by customer_name, customer_email order by order_created_date) as before
    from days where place = 1
)
select customer_name, customer_email, customer_address, order_created_date as valid_from,
       lead(order_created_date) over (partition by customer_name, customer_email order by order_created_date) - 1 as valid_to
from moves where customer_address is distinct from before"""

_PERSON = ", ".join(f"lower(regexp_replace({c}, '^[\\s\\p{{Z}}\\x85]+|[\\s\\p{{Z}}\\x85]+$', '', 'g')) as _{c}" for c in ("customer_name", "customer_email"))

MERGE_CUSTOMER_IDENTITIES_SQL = f"""{WAREHOUSE_CTES}, named as (select *, {_PERSON} from facts),
persons as (
    select _customer_name, _customer_email, min((customer_name, customer_email)) as master, count(distinct (customer_name, customer_email)) as n_identities
    from named group by all
),
orders as (
    select distinct _customer_name, _customer_email, craftsman_name, craftsman_email, product_name, product_description, product_price, order_created_date
    from named
),
totals as (
    select _customer_name, _customer_email, count(*) as merged_orders, cast(sum(product_price) as decimal(25,2)) as merged_money
    from orders group by all
)
select distinct customer_name, customer_email, master[1] as master_name, master[2] as master_email, n_identities, merged_orders, merged_money
from named join persons using (_customer_name, _customer_email) join totals using (_customer_name, _customer_email)"""

COMPLETION_SURVIVAL_SQL = f"""{WAREHOUSE_CTES}, spans as (
    select craftsman_name, craftsman_email, order_completion_date is not null as completed,
           cast(coalesce(order_completion_date, date '2024-03-31') - order_created_date as int) as days
    from facts where order_completion_date is not null or order_status in ('created', 'in progress', 'delivery')
),
counted as (
    select craftsman_name, craftsman_email, days, count(*) filter (completed) as n_completed, count(*) as n from spans group by all
),
risks as (
    select * exclude (n), cast(sum(n) over (partition by craftsman_name, craftsman_email order by days desc) as bigint) as n_at_risk from counted
)
select *, 1 - product(1 - n_completed / n_at_risk) over (partition by craftsman_name, craftsman_email order by days) as share_completed
from risks where n_completed > 0"""
