-- The files whose header shows too few of the columns that their feed demands.
WITH demands(feed, at_least, known) AS (
    VALUES ('diversificacao', 11, ['Data', 'Cliente', 'Assessor', 'Produto', 'Sub Produto', 'CNPJ Fundo', 'Ativo',
                                   'Emissor', 'Data de Vencimento', 'Quantidade', 'NET']),
           ('nps_envios', 7, ['Survey ID', 'Customer ID', 'Assessor', 'Data de Entrega', 'Data da Resposta',
                              'Survey status', 'Invitation opened']),
           ('nps_respostas', 10, ['Survey ID', 'Customer ID', 'Assessor', 'Delivered on date', 'Data da Resposta',
                                  'NPS Assessor', 'NPS Casa', 'Recomendaria Assessor', 'Razão NPS', 'Comentário',
                                  'Link to Response'])
)
SELECT file_path, arrived_at AS loaded_at
FROM named_files JOIN demands USING (feed)
WHERE len(list_intersect(known, header)) < at_least
