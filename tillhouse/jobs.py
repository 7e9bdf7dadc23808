"""Registry of jobs by name. Each job takes a SparkSession and the raw table directory, and returns a DataFrame."""

from tillhouse.audits.billing import (
    billing_quality_audit,
    late_arrival_profile,
    missing_rate_report,
)
from tillhouse.audits.costs import cost_basis_summary
from tillhouse.audits.ledger import cost_ledger_audit
from tillhouse.audits.lineage import document_flow_reach, reversal_chains
from tillhouse.audits.numbering import fiscal_number_gaps
from tillhouse.catalogs.addresses import order_address_load
from tillhouse.catalogs.dimensions import dimension_catalogs_load
from tillhouse.catalogs.documents import document_catalog_load
from tillhouse.catalogs.floor_area import floor_area_ec_load, floor_area_pe_load
from tillhouse.catalogs.geography import city_catalog_load, country_catalog_load
from tillhouse.catalogs.rates import rate_catalog_load
from tillhouse.catalogs.shipping import shipping_catalog_load
from tillhouse.catalogs.stores import store_catalog_load
from tillhouse.customers.cohorts import web_account_cohorts
from tillhouse.customers.identity import customer_identity_clusters
from tillhouse.customers.value import customer_value
from tillhouse.maintenance.key_rotation import cipher_key_rotation
from tillhouse.models.declines import payment_decline_model
from tillhouse.models.demand import store_demand_forecast
from tillhouse.models.discounts import discount_response
from tillhouse.models.missing_cost import missing_cost_model
from tillhouse.models.recommendations import product_recommendations
from tillhouse.models.segments import customer_segments
from tillhouse.orders.backlog import order_backlog
from tillhouse.orders.delivery import carrier_lead_times, delivery_promise
from tillhouse.orders.funnel import web_order_funnel
from tillhouse.orders.milestones import delivery_milestones
from tillhouse.orders.price_correction import price_correction_merge
from tillhouse.orders.sellers import order_sellers, seller_master_dedup
from tillhouse.orders.web_versions import web_order_upsert
from tillhouse.payments.collections_fact import payment_collections_load, payment_media
from tillhouse.payments.reconciliation import (
    duplicate_charges,
    payment_order_reconciliation,
)
from tillhouse.plans.daily_run import mart_daily_run
from tillhouse.publishing.runs import publish_run
from tillhouse.reports.products import (
    basket_pairs,
    margin_rollup,
    product_abc,
    product_return_rates,
    top_products_per_store,
)
from tillhouse.reports.sketches import (
    approx_distinct_customers,
    approx_frequent_products,
    approx_ticket_quantiles,
)
from tillhouse.reports.stores import (
    like_for_like_sales,
    sales_by_concept,
    sales_per_square_metre,
    sales_usd_consolidated,
    store_year_over_year,
)
from tillhouse.sales.costs import (
    cost_cascade_ec,
    cost_cascade_pe,
    ledger_real_cost,
    web_cost_ec,
)
from tillhouse.sales.fact import (
    sales_fact_ec_load,
    sales_fact_pe_load,
    sales_order_details,
)
from tillhouse.sales.labels import sales_labels
from tillhouse.sales.measures import invoice_totals_pe, sales_base_ec, sales_base_pe
from tillhouse.sales.open_orders import open_orders_refresh
from tillhouse.sales.order_fact import order_fact_load
from tillhouse.sales.order_links import (
    invoice_order_link,
    microsite_attribution,
    returns_double_entry,
)
from tillhouse.sales.parties import sales_parties_ec
from tillhouse.sales.stores import store_assignment_ec, store_assignment_pe
from tillhouse.sales.wholesale import wholesale_split
from tillhouse.stock.balances import (
    moving_average_cost,
    stock_ageing,
    stock_cover,
    stock_daily_balance,
)
from tillhouse.stock.counts import stock_counts_load
from tillhouse.stock.movements import stock_movements_load
from tillhouse.stock.valuation import (
    stock_snapshots_conformed,
    unit_stock_cost,
    web_cost_periods,
    web_cost_source_pick,
    web_costs_load,
)
from tillhouse.streaming.card_sessions import stream_card_sessions
from tillhouse.streaming.daily_sales import stream_daily_sales
from tillhouse.streaming.order_payments import stream_payment_order_match
from tillhouse.streaming.payment_totals import stream_payment_totals
from tillhouse.streaming.stock_on_hand import stream_stock_on_hand

_ALL_JOBS = (
    # Catalogs
    store_catalog_load,
    rate_catalog_load,
    country_catalog_load,
    city_catalog_load,
    floor_area_ec_load,
    floor_area_pe_load,
    document_catalog_load,
    shipping_catalog_load,
    dimension_catalogs_load,
    order_address_load,
    # Sales
    sales_fact_ec_load,
    sales_fact_pe_load,
    sales_order_details,
    open_orders_refresh,
    order_fact_load,
    sales_base_ec,
    sales_base_pe,
    store_assignment_ec,
    store_assignment_pe,
    sales_parties_ec,
    ledger_real_cost,
    cost_cascade_ec,
    cost_cascade_pe,
    web_cost_ec,
    invoice_order_link,
    microsite_attribution,
    returns_double_entry,
    wholesale_split,
    sales_labels,
    invoice_totals_pe,
    # Stock
    stock_movements_load,
    stock_snapshots_conformed,
    unit_stock_cost,
    web_cost_source_pick,
    web_cost_periods,
    web_costs_load,
    stock_daily_balance,
    stock_ageing,
    stock_cover,
    moving_average_cost,
    stock_counts_load,
    # Payments
    payment_collections_load,
    payment_media,
    payment_order_reconciliation,
    duplicate_charges,
    # Orders
    delivery_milestones,
    order_sellers,
    seller_master_dedup,
    price_correction_merge,
    web_order_upsert,
    web_order_funnel,
    order_backlog,
    carrier_lead_times,
    delivery_promise,
    # Customers
    customer_value,
    web_account_cohorts,
    customer_identity_clusters,
    # Audits
    billing_quality_audit,
    missing_rate_report,
    late_arrival_profile,
    cost_basis_summary,
    cost_ledger_audit,
    fiscal_number_gaps,
    document_flow_reach,
    reversal_chains,
    # Reports
    sales_by_concept,
    sales_per_square_metre,
    margin_rollup,
    store_year_over_year,
    like_for_like_sales,
    sales_usd_consolidated,
    top_products_per_store,
    product_abc,
    product_return_rates,
    basket_pairs,
    approx_distinct_customers,
    approx_ticket_quantiles,
    approx_frequent_products,
    # Models
    store_demand_forecast,
    missing_cost_model,
    payment_decline_model,
    customer_segments,
    discount_response,
    product_recommendations,
    # Streaming
    stream_daily_sales,
    stream_payment_totals,
    stream_stock_on_hand,
    stream_payment_order_match,
    stream_card_sessions,
    # Publishing
    publish_run,
    # Maintenance
    cipher_key_rotation,
    # Plans
    mart_daily_run,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
