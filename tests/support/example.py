"""A single-day dataset small enough to verify the results by hand."""

from datetime import date

DAY = date(2021, 1, 29)

TABLES = {
    "backlog_prev": """
        case_id,entry_ts,filing_no,portfolio,request_type,phase,team,assignee,due_date
        1,2021-01-04,1,PRESTAÇÃO DE CONTAS,A,Solicitação,G1,u1,2021-02-01
        2,2021-01-04,1,PRESTAÇÃO DE CONTAS,A,Solicitação,G1,u1,2021-02-01
        3,2021-01-04,1,PRESTAÇÃO DE CONTAS,A,Solicitação,G1,u1,2021-02-01
        4,2021-01-04,,PLANOS ECONOMICOS,A,Solicitação,G1,u1,2021-02-01
        5,,1,PLANOS ECONOMICOS,A,Solicitação,G1,u1,2021-02-01
        6,2021-01-04,1,ASSUNTOS CORPORATIVOS,A,Solicitação,G1,u1,2021-02-01
        7,2021-01-04,1,Grandes Causas,A,Análise,G1,u1,2021-02-01
        -8,2021-01-04,1,PLANOS ECONOMICOS,A,Solicitação,G1,u1,2021-02-01
        9,2021-01-04,1,PRESTAÇÃO DE CONTAS,A,Solicitação,G1,u1,2021-02-01
    """,
    "backlog_curr": """
        case_id,entry_ts,filing_no,phase,team,assignee
        1,2021-01-04,1,Análise,G2,u2
        3,2021-01-04,1,Solicitação,G2,u2
        4,2021-01-04,,Solicitação,G1,u1
        6,2021-01-04,1,Análise,G2,u2
        6,2021-01-04,1,Triagem,G3,u3
        10,2021-01-29,1,Solicitação,G1,u1
    """,
    "follow_ups": """
        case_id,entry_ts,portfolio,phase,team,assignee,note
        20,2021-01-04,Grandes Causas,Finalizado,G2,u2,extra column
    """,
    "work_plan": """
row_seq,case_id,entry_ts,portfolio,request_type,demand_type,phase,team,assignee,due_date,plan_date
        1,1,2021-01-04,PRESTAÇÃO DE CONTAS,A,N,Solicitação,G1,u1,2021-02-05,2021-01-29
        2,1,2021-01-04,PRESTAÇÃO DE CONTAS,A,N,Solicitação,G2,u1,2021-02-01,2021-01-29
        3,1,2021-01-04,PRESTAÇÃO DE CONTAS,A,N,Solicitação,G3,u1,,2021-01-29
        4,2,2021-01-04,PRESTAÇÃO DE CONTAS,A,N,Solicitação,G1,u1,2021-02-01,2021-01-29
        5,3,2021-01-04,PRESTAÇÃO DE CONTAS,A,N,Solicitação,G1,u1,2021-02-01,2021-01-29
        6,4,2021-01-04,PLANOS ECONOMICOS,A,N,Solicitação,G1,u1,2021-02-01,2021-01-29
        7,5,,PLANOS ECONOMICOS,A,N,Solicitação,G1,u1,2021-02-01,2021-01-29
        8,-8,2021-01-04,PLANOS ECONOMICOS,A,N,Solicitação,G1,u1,2021-02-01,2021-01-29
        9,6,2021-01-04,ASSUNTOS CORPORATIVOS,A,N,Solicitação,G1,u1,2021-02-01,2021-01-29
        10,6,2021-01-04,Grandes Causas,B,N,Solicitação,G1,u1,2021-02-01,2021-01-29
        11,20,2021-01-04,Grandes Causas,A,N,Finalizado,G2,u2,2021-02-01,2021-01-29
        12,30,2021-01-04,PLANOS ECONOMICOS,A,N,Solicitação,G1,u1,2021-02-01,2021-01-29
        13,30,2021-01-04,PLANOS ECONOMICOS,A,N,Triagem,G1,u1,2021-02-09,2021-01-29
        14,2,2021-01-04,PRESTAÇÃO DE CONTAS,A,N,Solicitação,G1,u1,2021-02-01,2021-01-28
        15,31,2020-01-02,PRESTAÇÃO DE CONTAS,A,N,Solicitação,G1,u1,2020-02-01,2020-01-15
        16,32,2020-12-01,PRESTAÇÃO DE CONTAS,A,N,Solicitação,G1,u1,2021-01-01,2020-12-10
        17,33,2021-01-04,PRESTAÇÃO DE CONTAS,A,N,Solicitação,G1,u1,2021-02-01,2021-01-30
        18,34,2021-01-04,,A,N,Solicitação,G1,u1,2021-02-01,2021-01-29
        19,,2020-12-01,PLANOS ECONOMICOS,A,N,Solicitação,G1,u1,2021-01-01,2020-12-10
        20,34,2021-01-04,,A,N,Solicitação,G0,u1,2021-02-01,2021-01-29
    """,
    "case_registry": """
        registry_id,entry_ts
        1,2019-10-15
        2,2019-10-15 09:30
        3,2019-10-16
        4,
    """,
}
