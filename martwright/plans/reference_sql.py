"""Reference SQL for the single-load jobs, as plain SQL over the eight source tables as views.

These state the jobs' results declaratively (window functions instead of the distributed
operators) so that the Spark plans can be compared with an independent engine on the same tables.
Surrogate keys of a first load into an empty warehouse are numbered in natural-key order.
"""

from __future__ import annotations

from martwright.schemas import SOURCE_SCHEMAS

# The star of a first load: distinct records, valid records, dimensions with keys, facts.
WAREHOUSE_CTES = """
with records as (
    select order_id, order_created_date, order_completion_date, order_status,
           craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
           product_id, product_name, product_description, product_type, product_price,
           customer_id, customer_name, customer_address, customer_birthday, customer_email
    from wide_orders
    union
    select o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           p.craftsman_id, p.craftsman_name, p.craftsman_address, p.craftsman_birthday, p.craftsman_email,
           p.product_id, p.product_name, p.product_description, p.product_type, p.product_price,
           o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
    from master_orders o join master_products p
      on o.craftsman_id = p.craftsman_id and o.product_id = p.product_id
    union
    select o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           c.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email,
           o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
           u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
    from shop_orders o join shop_craftsmen c on o.craftsman_id = c.craftsman_id
                       join shop_customers u on o.customer_id = u.customer_id
    union
    select o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email,
           o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
           u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
    from ext_orders o join ext_customers u on o.customer_id = u.customer_id
),
valid as (
    select * from records
    where customer_name is not null and customer_email is not null
      and craftsman_name is not null and craftsman_email is not null
      and product_name is not null and product_description is not null and product_price is not null
),
cust_pick as (
    select customer_name, customer_email, customer_address, customer_birthday,
           row_number() over (partition by customer_name, customer_email
                              order by customer_address asc nulls last, customer_birthday asc nulls last) as rn
    from valid
),
d_customer as (
    select row_number() over (order by customer_name, customer_email) as customer_id,
           customer_name, customer_address, customer_birthday, customer_email
    from cust_pick where rn = 1
),
craft_pick as (
    select craftsman_name, craftsman_email, craftsman_address, craftsman_birthday,
           row_number() over (partition by craftsman_name, craftsman_email
                              order by craftsman_address asc nulls last, craftsman_birthday asc nulls last) as rn
    from valid
),
d_craftsman as (
    select row_number() over (order by craftsman_name, craftsman_email) as craftsman_id,
           craftsman_name, craftsman_address, craftsman_birthday, craftsman_email
    from craft_pick where rn = 1
),
prod_pick as (
    select product_name, product_description, product_price, product_type,
           row_number() over (partition by product_name, product_description, product_price
                              order by product_type asc nulls last) as rn
    from valid
),
d_product as (
    select row_number() over (order by product_name, product_description, product_price) as product_id,
           product_name, product_description, product_type, product_price
    from prod_pick where rn = 1
),
fact_pick as (
    select customer_name, customer_email, craftsman_name, craftsman_email,
           product_name, product_description, product_price, order_created_date,
           order_completion_date, order_status,
           row_number() over (partition by customer_name, customer_email, craftsman_name, craftsman_email,
                                           product_name, product_description, product_price, order_created_date
                              order by order_completion_date desc nulls last, order_status asc nulls last) as rn
    from valid
),
facts as (
    select * exclude (rn) from fact_pick where rn = 1
),
lines as (
    select c.customer_id, k.craftsman_id, p.product_id,
           f.customer_name, f.customer_email, f.craftsman_name, f.craftsman_email,
           f.product_name, f.product_description, f.product_price, f.order_created_date,
           p.product_type, f.order_completion_date, f.order_status,
           c.customer_address, c.customer_birthday, k.craftsman_address, k.craftsman_birthday,
           (f.order_completion_date - f.order_created_date) as duration_days,
           strftime(f.order_created_date, '%Y-%m') as report_period
    from facts f
    join d_customer c using (customer_name, customer_email)
    join d_craftsman k using (craftsman_name, craftsman_email)
    join d_product p using (product_name, product_description, product_price)
)
"""

# Money helpers in whole cents: half away from zero, exact for any group size.
_PLATFORM = "(sign(cast(sum(product_price) * 100 as hugeint)) * ((abs(cast(sum(product_price) * 100 as hugeint)) + 500) // 1000))"
_AVG = (
    "(sign(cast(sum(product_price) * 100 as hugeint)) * ((2 * abs(cast(sum(product_price) * 100 as hugeint)) + count(*))"
    " // (2 * count(*))) / 100.0)"
)


def _metrics(group: str, money_alias: str) -> str:
    return f"""
    select {group},
           cast(sum(product_price) as decimal(15,2)) as {money_alias},
           cast({_PLATFORM} as bigint) as platform_money,
           count(*) as count_order,
           cast({_AVG} as decimal(10,2)) as avg_price_order,
           cast(quantile_cont(duration_days, 0.5) as decimal(10,1)) as median_time_order_completed,
           count(*) filter (where order_status = 'created') as count_order_created,
           count(*) filter (where order_status = 'in progress') as count_order_in_progress,
           count(*) filter (where order_status = 'delivery') as count_order_delivery,
           count(*) filter (where order_status = 'done') as count_order_done,
           count(*) filter (where order_status <> 'done') as count_order_not_done
    from lines group by {group}
    """


def _favourite(party: str, scope: str, item: str, alias: str) -> str:
    return f"""
    select {scope}, {item} as {alias} from (
        select {scope}, {item}, row_number() over (partition by {scope} order by count(*) desc, {item} asc) as rn
        from lines where {item} is not null group by {scope}, {item}
    ) where rn = 1
    """


def _party_report(party: str, partner: str, partner_alias: str, money: str, attrs: str, dim: str, scope: str) -> str:
    return (
        WAREHOUSE_CTES
        + f""",
metrics as ({_metrics(f"{party}, report_period", money)}),
fav_cat as ({_favourite(party, scope, "product_type", "top_product_category")}),
fav_partner as ({_favourite(party, scope, partner, partner_alias)})
select m.{party}, {attrs}, m.{money}, m.platform_money, m.count_order, m.avg_price_order,
       m.median_time_order_completed, fc.top_product_category, fp.{partner_alias},
       m.count_order_created, m.count_order_in_progress, m.count_order_delivery, m.count_order_done,
       m.count_order_not_done, m.report_period
from metrics m
join {dim} d on d.{party} = m.{party}
left join fav_cat fc on {_on("fc", scope)}
left join fav_partner fp on {_on("fp", scope)}
"""
    )


def _on(alias: str, scope: str) -> str:
    return " and ".join(f"{alias}.{c.strip()} = m.{c.strip()}" for c in scope.split(","))


_CUSTOMER_ATTRS = "d.customer_name, d.customer_address, d.customer_birthday, d.customer_email"
_CRAFTSMAN_ATTRS = "d.craftsman_name, d.craftsman_address, d.craftsman_birthday, d.craftsman_email"

CUSTOMER_REPORT_SQL = _party_report(
    "customer_id", "craftsman_id", "top_craftsman", "customer_money", _CUSTOMER_ATTRS, "d_customer", "customer_id"
)
CUSTOMER_REPORT_MONTHLY_FAVOURITES_SQL = _party_report(
    "customer_id",
    "craftsman_id",
    "top_craftsman",
    "customer_money",
    _CUSTOMER_ATTRS,
    "d_customer",
    "customer_id, report_period",
)
CRAFTSMAN_REPORT_SQL = _party_report(
    "craftsman_id", "customer_id", "top_customer", "craftsman_money", _CRAFTSMAN_ATTRS, "d_craftsman", "craftsman_id"
)

FACT_KEY_COLUMNS = (
    "customer_name, customer_email, craftsman_name, craftsman_email, "
    "product_name, product_description, product_price, order_created_date"
)

WAREHOUSE_FACTS_SQL = WAREHOUSE_CTES + f"select {FACT_KEY_COLUMNS}, order_completion_date, order_status from facts"

ORDER_LINES_SQL = (
    WAREHOUSE_CTES
    + f"""select {FACT_KEY_COLUMNS}, product_type, order_completion_date, order_status,
       cast(duration_days as integer) as duration_days, report_period from lines"""
)

MONTHLY_METRICS_SQL = (
    WAREHOUSE_CTES
    + f""", m as ({_metrics("customer_name, customer_email, report_period", "customer_money")})
select * from m"""
)

CATEGORY_FREQUENCY_SQL = (
    WAREHOUSE_CTES
    + """select customer_name, customer_email, product_type, count(*) as n_orders
from lines where product_type is not null group by 1, 2, 3"""
)

CRAFTSMAN_FREQUENCY_SQL = (
    WAREHOUSE_CTES
    + """select customer_name, customer_email, craftsman_name, craftsman_email, count(*) as n_orders
from lines group by 1, 2, 3, 4"""
)

TIED_TOP_CATEGORIES_SQL = (
    WAREHOUSE_CTES
    + """, freq as (select customer_name, customer_email, product_type, count(*) as n_orders
              from lines where product_type is not null group by 1, 2, 3)
select customer_name, customer_email, product_type, n_orders from (
    select *, max(n_orders) over (partition by customer_name, customer_email) as top from freq
) where n_orders = top"""
)

FAVOURITE_CATEGORY_SQL = (
    WAREHOUSE_CTES
    + """, freq as (select customer_name, customer_email, product_type, count(*) as n_orders
              from lines where product_type is not null group by 1, 2, 3)
select customer_name, customer_email, product_type, n_orders from (
    select *, row_number() over (partition by customer_name, customer_email
                                 order by n_orders desc, product_type asc) as rn from freq
) where rn = 1"""
)

FAVOURITE_CRAFTSMAN_SQL = (
    WAREHOUSE_CTES
    + """, freq as (select customer_name, customer_email, craftsman_id, craftsman_name, craftsman_email, count(*) as n_orders
              from lines group by 1, 2, 3, 4, 5)
select customer_name, customer_email, craftsman_name, craftsman_email, n_orders from (
    select *, row_number() over (partition by customer_name, customer_email
                                 order by n_orders desc, craftsman_id asc) as rn from freq
) where rn = 1"""
)

RECORD_COLUMNS_SQL = (
    "order_id, order_created_date, order_completion_date, order_status, "
    "craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, "
    "product_id, product_name, product_description, product_type, product_price, "
    "customer_id, customer_name, customer_address, customer_birthday, customer_email"
)

RESOLVE_KEYS_SQL = (
    WAREHOUSE_CTES
    + f""", versions as (select distinct {FACT_KEY_COLUMNS}, order_completion_date, order_status from valid)
select v.customer_name, v.customer_email, v.craftsman_name, v.craftsman_email, v.product_name,
       v.product_description, v.product_price, v.order_created_date,
       c.customer_id, k.craftsman_id, p.product_id, v.order_completion_date, v.order_status
from versions v
join d_customer c using (customer_name, customer_email)
join d_craftsman k using (craftsman_name, craftsman_email)
join d_product p using (product_name, product_description, product_price)"""
)

ASSIGN_SURROGATE_KEYS_SQL = WAREHOUSE_CTES + "select customer_name, customer_email, customer_id from d_customer"

CONFORM_WIDE_SOURCE_SQL = f"select {RECORD_COLUMNS_SQL} from wide_orders"

ASSEMBLE_CATALOG_SOURCE_SQL = """
select o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
       p.craftsman_id, p.craftsman_name, p.craftsman_address, p.craftsman_birthday, p.craftsman_email,
       p.product_id, p.product_name, p.product_description, p.product_type, p.product_price,
       o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
from master_orders o join master_products p on o.craftsman_id = p.craftsman_id and o.product_id = p.product_id"""

ASSEMBLE_NORMALIZED_SOURCE_SQL = """
select o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
       c.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email,
       o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
       u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
from shop_orders o join shop_craftsmen c on o.craftsman_id = c.craftsman_id
                   join shop_customers u on o.customer_id = u.customer_id"""

ASSEMBLE_EXTERNAL_SOURCE_SQL = """
select o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
       o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email,
       o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
       u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
from ext_orders o join ext_customers u on o.customer_id = u.customer_id"""

UNION_SOURCES_SQL = WAREHOUSE_CTES + "select * from records"

REJECT_INVALID_RECORDS_SQL = (
    WAREHOUSE_CTES
    + f"""select {RECORD_COLUMNS_SQL},
       list_filter([case when customer_name is null then 'customer_name' end,
                    case when customer_email is null then 'customer_email' end,
                    case when craftsman_name is null then 'craftsman_name' end,
                    case when craftsman_email is null then 'craftsman_email' end,
                    case when product_name is null then 'product_name' end,
                    case when product_description is null then 'product_description' end,
                    case when product_price is null then 'product_price' end], lambda x: x is not null) as missing
from records
where customer_name is null or customer_email is null or craftsman_name is null or craftsman_email is null
   or product_name is null or product_description is null or product_price is null"""
)

ORPHAN_SOURCE_ORDERS_SQL = """
select distinct 'master_orders' as source_table, order_id, updated_at, craftsman_id, product_id, customer_id, 'catalogue' as missing
from master_orders o where not exists (select 1 from master_products p where p.craftsman_id = o.craftsman_id and p.product_id = o.product_id)
union all
select distinct 'shop_orders', order_id, updated_at, craftsman_id, product_id, customer_id, 'craftsman'
from shop_orders o where not exists (select 1 from shop_craftsmen c where c.craftsman_id = o.craftsman_id)
union all
select distinct 'shop_orders', order_id, updated_at, craftsman_id, product_id, customer_id, 'customer'
from shop_orders o where not exists (select 1 from shop_customers u where u.customer_id = o.customer_id)
union all
select distinct 'ext_orders', order_id, updated_at, craftsman_id, product_id, customer_id, 'customer'
from ext_orders o where not exists (select 1 from ext_customers u where u.customer_id = o.customer_id)"""

_TAGGED = """
tagged as (
    select 'wide' as source, * from wide_orders_rec
    union all select 'catalog', * from catalog_rec
    union all select 'normalized', * from normalized_rec
    union all select 'external', * from external_rec
),"""

_ASSEMBLED_CTES = f"""
with wide_orders_rec as ({CONFORM_WIDE_SOURCE_SQL}),
catalog_rec as ({ASSEMBLE_CATALOG_SOURCE_SQL}),
normalized_rec as ({ASSEMBLE_NORMALIZED_SOURCE_SQL}),
external_rec as ({ASSEMBLE_EXTERNAL_SOURCE_SQL}),
{_TAGGED}
valid_tagged as (
    select * from tagged
    where customer_name is not null and customer_email is not null
      and craftsman_name is not null and craftsman_email is not null
      and product_name is not null and product_description is not null and product_price is not null
)
"""

CROSS_SOURCE_DUPLICATES_SQL = (
    _ASSEMBLED_CTES
    + f""", pairs as (select distinct {FACT_KEY_COLUMNS}, source, order_id from valid_tagged),
per_key as (select {FACT_KEY_COLUMNS}, count(*) as n_pairs, count(distinct source) as n_sources,
                   count(distinct order_id) as n_order_ids from pairs group by all),
recs as (select {FACT_KEY_COLUMNS}, count(*) as n_records
         from (select distinct * exclude (source) from valid_tagged) group by all)
select {FACT_KEY_COLUMNS}, n_sources, n_order_ids, n_records
from per_key join recs using ({FACT_KEY_COLUMNS}) where n_pairs > 1"""
)

SOURCE_CONTRIBUTION_SQL = (
    _ASSEMBLED_CTES
    + f""", flagged as (
    select *, strftime(order_created_date, '%Y-%m') as report_period,
           (customer_name is not null and customer_email is not null and craftsman_name is not null
            and craftsman_email is not null and product_name is not null and product_description is not null
            and product_price is not null) as ok
    from tagged)
select source, report_period, count(*) as n_rows, count(*) filter (where ok) as n_valid,
       (select count(*) from (select distinct {FACT_KEY_COLUMNS} from flagged f2
                              where f2.ok and f2.source = f.source and f2.report_period is not distinct from f.report_period)) as n_facts
from flagged f group by source, report_period"""
)

DISTINCT_PARTY_VERSIONS_SQL = (
    WAREHOUSE_CTES
    + """select distinct 'customer' as kind, customer_name as name, customer_address as address,
       customer_birthday as birthday, customer_email as email from valid
union
select distinct 'craftsman', craftsman_name, craftsman_address, craftsman_birthday, craftsman_email from valid"""
)

NATURAL_KEY_CONFLICTS_SQL = (
    WAREHOUSE_CTES
    + """select 'customer' as kind, [customer_name, customer_email] as natural_key, count(*) as n_variants
from (select distinct customer_name, customer_email, customer_address, customer_birthday from valid)
group by customer_name, customer_email having count(*) > 1
union all
select 'craftsman', [craftsman_name, craftsman_email], count(*)
from (select distinct craftsman_name, craftsman_email, craftsman_address, craftsman_birthday from valid)
group by craftsman_name, craftsman_email having count(*) > 1
union all
select 'product', [product_name, product_description, cast(product_price as varchar)], count(*)
from (select distinct product_name, product_description, product_price, product_type from valid)
group by product_name, product_description, product_price having count(*) > 1"""
)

PRODUCT_PRICE_VERSIONS_SQL = (
    WAREHOUSE_CTES
    + """, prices as (select product_name, product_description, count(distinct product_price) as n_prices,
                  min(product_price) as min_price, max(product_price) as max_price
           from valid group by 1, 2 having count(distinct product_price) > 1),
nf as (select product_name, product_description, count(*) as n_facts from facts group by 1, 2)
select p.product_name, p.product_description, p.n_prices, p.min_price, p.max_price, coalesce(nf.n_facts, 0) as n_facts
from prices p left join nf using (product_name, product_description)"""
)

STATUS_ANOMALIES_SQL = (
    WAREHOUSE_CTES
    + f""", checks as (
    select {FACT_KEY_COLUMNS}, order_completion_date, order_status,
           unnest(list_filter([
               case when order_status is null then 'null_status' end,
               case when order_status is not null and order_status not in ('created', 'in progress', 'delivery', 'done')
                    then 'unknown_status' end,
               case when order_completion_date < order_created_date then 'completed_before_created' end,
               case when order_completion_date is not null and order_status is distinct from 'done'
                    then 'completion_not_done' end,
               case when order_status = 'done' and order_completion_date is null then 'done_without_completion' end
           ], lambda x: x is not null)) as anomaly
    from facts)
select * from checks"""
)

def _over_report(select: str) -> str:
    """A query over the customer report, with the report's own CTEs inlined."""
    body = CUSTOMER_REPORT_SQL[len(WAREHOUSE_CTES) :]
    head, final = body.rsplit("select m.customer_id", 1)
    return WAREHOUSE_CTES + head + ", report as (select m.customer_id" + final + ")\n" + select


TOP_CUSTOMERS_BY_MONTH_SQL = _over_report(
    """select report_period, customer_name, customer_email, customer_money, spend_rank from (
    select report_period, customer_name, customer_email, customer_money,
           cast(rank() over (partition by report_period order by customer_money desc) as integer) as spend_rank
    from report) where spend_rank <= 10"""
)

PLATFORM_REVENUE_BY_MONTH_SQL = _over_report(
    """select report_period, cast(sum(customer_money) as decimal(25,2)) as customer_money,
       cast(sum(platform_money) as bigint) as platform_money, cast(sum(count_order) as bigint) as count_order,
       count(*) as active_customers
from report group by report_period"""
)

STATUS_COUNTS_BY_MONTH_SQL = (
    WAREHOUSE_CTES
    + """select report_period, order_status, count(*) as n_orders, cast(sum(product_price) as decimal(25,2)) as value
from lines group by report_period, order_status"""
)

CUSTOMER_LIFETIME_SUMMARY_SQL = (
    WAREHOUSE_CTES
    + """select customer_name, customer_email, cast(sum(product_price) as decimal(25,2)) as total_money,
       count(*) as n_orders, count(*) filter (where order_status = 'done') as n_done,
       min(report_period) as first_period, max(report_period) as last_period,
       count(distinct report_period) as active_months
from lines group by customer_name, customer_email"""
)

CATEGORY_SALES_BY_MONTH_SQL = (
    WAREHOUSE_CTES
    + """select report_period, product_type, count(*) as n_orders, cast(sum(product_price) as decimal(25,2)) as revenue,
       count(distinct (customer_name, customer_email)) as n_customers
from lines group by report_period, product_type"""
)

CRAFTSMAN_SALES_BY_MONTH_SQL = (
    WAREHOUSE_CTES
    + f"""select craftsman_name, craftsman_email, report_period, count(*) as n_orders,
       cast(sum(product_price) as decimal(25,2)) as revenue, cast({_PLATFORM} as bigint) as platform_money,
       count(distinct (customer_name, customer_email)) as n_customers
from lines group by craftsman_name, craftsman_email, report_period"""
)

OPEN_ORDER_BACKLOG_SQL = (
    WAREHOUSE_CTES
    + """, as_of as (
    select cast(max(updated_at) as date) as d from (
        select updated_at from wide_orders union all select updated_at from master_orders
        union all select updated_at from shop_orders union all select updated_at from ext_orders))
select order_status,
       case when age <= 30 then '0-30' when age <= 90 then '31-90' when age <= 365 then '91-365' else '>365' end as age_band,
       count(*) as n_orders, cast(sum(product_price) as decimal(25,2)) as value, min(order_created_date) as oldest_created
from (select *, (select d from as_of) - order_created_date as age from lines
      where order_status is distinct from 'done')
group by 1, 2"""
)

COMPLETION_TIME_BY_CATEGORY_SQL = (
    WAREHOUSE_CTES
    + """select product_type, report_period, count(*) as n_completed,
       cast(quantile_cont(duration_days, 0.5) as decimal(10,1)) as median_days
from lines where duration_days is not null and product_type is not null group by 1, 2"""
)

_ACTIVE_MONTHS = """, active as (select distinct customer_name, customer_email, report_period from lines),
firsts as (select customer_name, customer_email, min(report_period) as first_period from active group by 1, 2)
"""

REPEAT_PURCHASE_RATE_SQL = (
    WAREHOUSE_CTES
    + _ACTIVE_MONTHS
    + """select report_period, count(*) as active, count(*) filter (where report_period > first_period) as returning,
       (count(*) filter (where report_period > first_period)) / count(*) as rate
from active join firsts using (customer_name, customer_email) group by report_period"""
)

CUSTOMER_COHORT_RETENTION_SQL = (
    WAREHOUSE_CTES
    + _ACTIVE_MONTHS
    + """, m as (
    select first_period as cohort_period,
           cast((cast(substr(report_period, 1, 4) as integer) * 12 + cast(substr(report_period, 6, 2) as integer))
              - (cast(substr(first_period, 1, 4) as integer) * 12 + cast(substr(first_period, 6, 2) as integer)) as integer)
               as months_since
    from active join firsts using (customer_name, customer_email)),
sizes as (select cohort_period, count(*) as cohort_size from m where months_since = 0 group by 1)
select cohort_period, months_since, count(*) as active_customers, any_value(cohort_size) as cohort_size
from m join sizes using (cohort_period) group by 1, 2"""
)

CATEGORY_PAIR_AFFINITY_SQL = (
    WAREHOUSE_CTES
    + """, bought as (select distinct customer_name, customer_email, product_type from lines where product_type is not null),
buyers as (select product_type, count(*) as n from bought group by 1)
select a.product_type as category_a, b.product_type as category_b, count(*) as n_customers,
       any_value(ba.n) as n_a, any_value(bb.n) as n_b
from bought a join bought b on a.customer_name = b.customer_name and a.customer_email = b.customer_email
                           and a.product_type < b.product_type
join buyers ba on ba.product_type = a.product_type
join buyers bb on bb.product_type = b.product_type
group by 1, 2"""
)

AGE_BAND_SPEND_SQL = (
    WAREHOUSE_CTES
    + """, aged as (
    select *, year(order_created_date) - year(customer_birthday)
              - case when month(order_created_date) < month(customer_birthday)
                       or (month(order_created_date) = month(customer_birthday)
                           and day(order_created_date) < day(customer_birthday)) then 1 else 0 end as age
    from lines)
select report_period,
       case when customer_birthday is null then 'unknown' when age < 25 then '<25' when age < 35 then '25-34'
            when age < 45 then '35-44' when age < 55 then '45-54' when age < 65 then '55-64' else '65+' end as age_band,
       count(*) as n_orders, cast(sum(product_price) as decimal(25,2)) as spend,
       count(distinct (customer_name, customer_email)) as n_customers
from aged group by 1, 2"""
)

CRAFTSMAN_CUSTOMER_REACH_SQL = (
    WAREHOUSE_CTES
    + """, pairs as (select craftsman_name, craftsman_email, customer_name, customer_email, count(*) as n,
                     sum(product_price) as money from lines group by 1, 2, 3, 4)
select craftsman_name, craftsman_email, count(*) as n_customers, count(*) filter (where n >= 2) as repeat_customers,
       cast(max(money) as double) / cast(sum(money) as double) as top_customer_share
from pairs group by 1, 2"""
)

_MART_REQUIRED = (
    "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email", "customer_money",
    "platform_money", "count_order", "avg_price_order", "top_product_category", "top_craftsman",
    "count_order_created", "count_order_in_progress", "count_order_delivery", "count_order_done",
    "count_order_not_done", "report_period",
)
CHECK_MART_CONSTRAINTS_SQL = _over_report(
    "select * from ("
    + " union all ".join(
        f"select 'not_null' as rule, '{c}' as column_name, count(*) filter (where {c} is null) as violations from report"
        for c in _MART_REQUIRED
    )
    + " union all select 'unique', 'customer_id,report_period', coalesce(sum(n), 0) from"
    " (select count(*) as n from report group by customer_id, report_period having count(*) > 1)"
    ") where violations > 0"
)

REBUILD_MART_SQL = _over_report(
    "select row_number() over (order by report_period, customer_id) as id, * from report"
)


SOURCE_QUALITY_PROFILE_SQL = "\nunion all\n".join(
    f"select '{table}' as table_name, '{col}' as column_name, count(*) as row_count, "
    f"count(*) - count({col}) as null_count, count(distinct {col}) as distinct_count from {table}"
    for table, schema in SOURCE_SCHEMAS.items()
    for col in schema.fieldNames()
)


def _legacy_and_external() -> tuple[str, str]:
    """The warehouse CTEs over the three legacy systems only, and over the external system only."""
    parts = WAREHOUSE_CTES.split("    union\n")
    head, wide_part = parts[0].split("with records as (\n", 1)
    legacy = head + "with records as (\n" + "    union\n".join([wide_part, *parts[1:3]]) + "),\n" + parts[3].split("),\n", 1)[1]
    external = head + "with records as (\n" + parts[3]
    return legacy, external


_LEGACY_CTES, _EXTERNAL_CTES = _legacy_and_external()

INTEGRATE_EXTERNAL_SOURCE_SQL = f"""
with legacy as ({_LEGACY_CTES} select * from facts),
external as ({_EXTERNAL_CTES} select * from facts)
select {FACT_KEY_COLUMNS}, order_completion_date, order_status, 'external' as values_from from external
union all
select {FACT_KEY_COLUMNS}, order_completion_date, order_status, 'legacy' from legacy l
where not exists (select 1 from external e where e.customer_name = l.customer_name and e.customer_email = l.customer_email
    and e.craftsman_name = l.craftsman_name and e.craftsman_email = l.craftsman_email and e.product_name = l.product_name
    and e.product_description = l.product_description and e.product_price = l.product_price
    and e.order_created_date = l.order_created_date)
"""
