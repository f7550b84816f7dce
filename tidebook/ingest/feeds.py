"""Registry of supported feeds. To support a new export, add its definition here."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidebook.functions.cells import (
    as_alphanumeric_code,
    as_code,
    as_compact_date,
    as_date,
    as_digits,
    as_direction,
    as_embedded_id,
    as_flag,
    as_id,
    as_money,
    as_month,
    as_slashed_date,
    as_text,
    as_trimmed,
)
from tidebook.ingest.extracts import RATE_FEED
from tidebook.ingest.feed import Feed, Field, NumericRule
from tidebook.ingest.strategies import AppendNewKeys, KeepLatest, ReplaceMonths
from tidebook.sources.landed import (
    ACCOUNT_MOVES,
    CLIENT_REGISTER,
    CLIENT_SNAPSHOTS,
    FLOW_LEDGER,
)

GENERIC_HANDLER = "generic"

# Maps the feed name in a file name to its account event kind.
_EVENT_KINDS = {"contas_a": "ativacao", "contas_h": "habilitacao", "contas_e": "evasao"}


def _parse_event_kind(_: Column) -> Column:
    kind_cases = (
        F.when(F.col("feed") == feed_name, kind)
        for feed_name, kind in _EVENT_KINDS.items()
    )
    return F.coalesce(*kind_cases, F.lit("desconhecido"))


def _get_arrival_date(_: Column) -> Column:
    return F.to_date("arrived_at")


def _parse_snapshot_date(cell: Column) -> Column:
    """Return the date in the file name.

    Cumulative files have none, so they use each row's `data_ref`, or the arrival date if that column is absent.
    """
    fallback_date = F.when(
        F.array_contains("header", "data_ref"), as_date(cell)
    ).otherwise(_get_arrival_date(cell))
    return F.coalesce("file_date", fallback_date)


def _parse_rate_date(cell: Column) -> Column:
    return F.when(F.col("file_path").endswith(".json"), as_slashed_date(cell))


def _make_bounded_int_parser(
    min_value: int, max_value: int
) -> Callable[[Column], Column]:
    return lambda cell: F.when(
        as_id(cell).between(min_value, max_value), as_id(cell)
    ).cast("int")


_AMOUNT_RULE = NumericRule("decimal(16,4)")
_INDEX_RULE = NumericRule("decimal(18,6)", null_as_zero=True)

SNAPSHOTS = Feed(
    "positivador",
    "client_snapshots",
    (
        Field("client_id", "Cliente", as_id, required=True),
        Field("snap_date", "data_ref", _parse_snapshot_date, required=True),
        Field("adviser_code", "Assessor", as_text, required=True),
        Field("profession", "Profissão", as_text),
        Field("sex", "Sexo", as_text),
        Field("segment", "Segmento", as_text),
        Field("signup_date", "Data de Cadastro", as_date),
        Field("birth_date", "Data de Nascimento", as_date),
        Field("is_active", "Status", as_flag),
        Field("declared_wealth", "Aplicação Financeira Declarada", _AMOUNT_RULE),
        Field("revenue_month", "Receita no Mês", _AMOUNT_RULE),
        Field("net_flow_month", "Captação Líquida em M", _AMOUNT_RULE),
        Field("net_wealth", "Net Em M", _AMOUNT_RULE),
        Field("fixed_income", "Renda Fixa", _AMOUNT_RULE),
        Field("equities", "Renda Variável", _AMOUNT_RULE),
        Field("funds", "Fundos", _AMOUNT_RULE),
        Field("real_estate", "Fundos Imobiliários", _AMOUNT_RULE),
        Field("pension", "Previdência", _AMOUNT_RULE),
    ),
    AppendNewKeys(
        ("client_id", "snap_date", "adviser_code"),
        last_line_wins=False,
        dated_by="snap_date",
    ),
    starts_from=CLIENT_SNAPSHOTS,
)
FLOWS = Feed(
    "captacao",
    "flow_ledger",
    (
        Field("client_id", "Cód do Cliente", as_id, required=True),
        Field("flow_date", "Data", as_date, required=True),
        Field("adviser_code", "Assessor", as_text, required=True),
        Field("channel", "Tipo de Captação", as_text, required=True),
        Field("direction", "Aux", as_direction),
        Field("amount", "Captação", NumericRule("decimal(18,2)"), required=True),
    ),
    ReplaceMonths("flow_date"),
    starts_from=FLOW_LEDGER,
)
ACCOUNT_EVENTS = Feed(
    "contas",
    "account_events",
    (
        Field("client_id", "Conta", as_id, required=True),
        Field("kind", None, _parse_event_kind),
        Field("move_date", "Data", as_date, required=True),
        Field("adviser_code", "Assessor", as_code, required=True),
        Field("wealth_band", "Faixa", as_text),
    ),
    ReplaceMonths("move_date", kind_column="kind"),
    starts_from=ACCOUNT_MOVES,
    starts_where="kind <> 'transferencia'",
)
TRANSFERS = Feed(
    "transferencia_clientes",
    "transfers",
    (
        Field("client_id", "Código do Cliente", as_id),
        Field("origin_code", "Código Assessor Origem", as_alphanumeric_code),
        Field("adviser_code", "Código Assessor Destino", as_alphanumeric_code),
        Field("requested_on", "Data Solicitação", as_date),
        Field("move_date", "Data Transferência", as_date),
        Field("status", "Status", as_text),
    ),
)
REGISTER = Feed(
    "rpa_clientes",
    "client_register",
    (
        Field("client_id", "client_id", as_id, required=True),
        Field("client_name", "client_name", as_trimmed),
        Field("phone", "phone", as_trimmed),
        Field("email", "email", as_text),
        Field("tax_id", "tax_id", as_trimmed),
        Field("declared_total", "declared_total", as_money),
        Field("suitability", "suitability", as_trimmed),
        Field("fee_based", "fee_based", as_trimmed),
        Field("segment", "segment", as_trimmed),
        Field("investor_type", "investor_type", as_trimmed),
        Field("adviser_code", "adviser_code", as_trimmed),
    ),
    AppendNewKeys(("client_id",), last_line_wins=True),
    starts_from=CLIENT_REGISTER,
)
RATES = Feed(
    RATE_FEED,
    "benchmark_rates",
    (
        Field("rate_date", "data", _parse_rate_date, required=True),
        Field("rate_pct", "valor", NumericRule("decimal(18,8)"), required=True),
    ),
    AppendNewKeys(("rate_date",), last_line_wins=True),
)
POSITIONS = Feed(
    "diversificacao",
    "positions",
    (
        Field("client_id", "Cliente", as_id, required=True),
        Field("as_of", "Data", as_date, required=True),
        Field("adviser_code", "Assessor", as_code),
        Field("product", "Produto", as_text),
        Field("sub_product", "Sub Produto", as_text),
        Field("asset", "Ativo", as_text),
        Field("issuer", "Emissor", as_text),
        Field("fund_tax_id", "CNPJ Fundo", as_digits),
        Field("maturity_date", "Data de Vencimento", as_date),
        Field("quantity", "Quantidade", NumericRule("decimal(18,4)")),
        Field("net_value", "NET", NumericRule("decimal(18,4)")),
    ),
    min_headers=11,
)
EXTERNAL_POSITIONS = Feed(
    "oi_extrato",
    "external_positions",
    (
        Field("client_id", "Cód. Conta", as_id),
        Field("as_of", None, _get_arrival_date),
        Field("adviser_code", "Cód. Assessor", as_code),
        Field("institution", "Instituição Bancária", as_text),
        Field("product", "Produtos", as_text),
        Field("sub_product", "Sub Produtos", as_text),
        Field("asset", "Ativo", as_text),
        Field("gross_value", "Valor Bruto", NumericRule("decimal(18,6)")),
        Field("net_value", "Valor Líquido", NumericRule("decimal(18,6)")),
    ),
)
CONSENTS = Feed(
    "oi_habilitacao",
    "consents",
    (
        Field(
            "yyyymm", "Mês", lambda cell: as_month(cell, separators="-/"), required=True
        ),
        Field("granted_on", "Data Permissão", as_compact_date, filled=True),
        Field("client_id", "Cód. Conta", as_embedded_id, required=True),
        Field("account_type", "Tipo Pessoa", as_text, required=True),
        Field("adviser_code", "Cód. Assessor", as_code, required=True),
        Field("status", "Status Termo", as_text, required=True),
        Field(
            "institution",
            "Instituição Bancária",
            lambda cell: F.coalesce(as_text(cell), F.lit("")),
        ),
        Field("sow", "SoW", _INDEX_RULE),
        Field("auc", "AuC", NumericRule("decimal(16,2)", null_as_zero=True)),
        Field(
            "client_group",
            "Grupo Clientes",
            lambda cell: F.coalesce(as_text(cell), F.lit("")),
        ),
    ),
    ReplaceMonths("yyyymm"),
)
EFFORT = Feed(
    "iea",
    "adviser_effort",
    (
        Field("adviser_code", "Código AAI", as_code, required=True),
        Field("yyyymm", "Ano/Mês", as_month, required=True),
        Field("effort", "IEA final", _INDEX_RULE),
        Field("prospecting", "Esforco Prospecção", _INDEX_RULE),
        Field("relationship", "Esforco Relacionamento", _INDEX_RULE),
    ),
    KeepLatest(("adviser_code", "yyyymm")),
)
SURVEY_SENDS = Feed(
    "nps_envios",
    "survey_sends",
    (
        Field("survey_id", "Survey ID", as_text),
        Field("client_id", "Customer ID", as_id),
        Field("adviser_code", "Assessor", as_code),
        Field("delivered_on", "Data de Entrega", as_date),
        Field("answered_on", "Data da Resposta", as_date),
        Field("status", "Survey status", as_text),
        Field("opened", "Invitation opened", as_text),
    ),
    min_headers=7,
)
SURVEY_ANSWERS = Feed(
    "nps_respostas",
    "survey_answers",
    (
        Field("survey_id", "Survey ID", as_text),
        Field("client_id", "Customer ID", as_id),
        Field("adviser_code", "Assessor", as_code),
        Field("delivered_on", "Delivered on date", as_date),
        Field("answered_on", "Data da Resposta", as_date),
        Field("adviser_score", "NPS Assessor", NumericRule("decimal(18,1)")),
        Field("firm_score", "NPS Casa", NumericRule("decimal(18,1)")),
        Field("would_recommend", "Recomendaria Assessor", as_text),
        Field("reason", "Razão NPS", as_text),
        Field("remark", "Comentário", as_text),
        Field("link", "Link to Response", as_text),
        Field("link_2", "Link to Response", as_text, second=True),
    ),
    min_headers=10,
)
RETURNS = Feed(
    "rentabilidade",
    "reported_returns",
    (
        Field("client_id", "client_id", as_id, required=True),
        Field("report_date", "report_date", as_date, required=True),
        Field("ret_year", "ret_year", _make_bounded_int_parser(0, 9999), required=True),
        Field("ret_month", "ret_month", _make_bounded_int_parser(1, 12), required=True),
        Field("return_pct", "return_pct", NumericRule("decimal(18,4)"), required=True),
    ),
)

FEEDS = (
    SNAPSHOTS,
    FLOWS,
    ACCOUNT_EVENTS,
    TRANSFERS,
    REGISTER,
    RATES,
    POSITIONS,
    EXTERNAL_POSITIONS,
    CONSENTS,
    EFFORT,
    SURVEY_SENDS,
    SURVEY_ANSWERS,
    RETURNS,
)


def resolve_feed_handler(feed_name: Column) -> Column:
    """Map a feed name to its registered handler or the generic one. Return null if the name is null or empty."""
    exact_match_handlers = [
        feed.handler for feed in FEEDS if feed is not ACCOUNT_EVENTS
    ]
    return (
        F.when(
            feed_name.startswith(f"{ACCOUNT_EVENTS.handler}_"), ACCOUNT_EVENTS.handler
        )
        .when(feed_name.isin(exact_match_handlers), feed_name)
        .when(feed_name != "", GENERIC_HANDLER)
    )
