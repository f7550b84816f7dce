-- Every dropped file with the handler that it is routed to.
SELECT *,
       CASE WHEN starts_with(feed, 'contas_') THEN 'contas'
            WHEN feed IN ('positivador', 'captacao', 'transferencia_clientes', 'diversificacao', 'oi_extrato',
                          'oi_habilitacao', 'iea', 'nps_envios', 'nps_respostas', 'rpa_clientes',
                          'rentabilidade', 'cdi') THEN feed
            WHEN feed IS NOT NULL THEN 'generic' END AS handler
FROM named_files
